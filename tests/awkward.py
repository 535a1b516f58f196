"""Small synthetic tables covering edge cases: ties, nulls, duplicates, gaps and malformed files."""

import json
import random
from datetime import date, datetime, timedelta

HEADER = "date,hospital,daily,blood_a,blood_b,blood_o,blood_ab"

CSV_FILES = [
    None,
    "",
    "\n\r\n",
    HEADER,
    f"{HEADER}\n2020-01-01,Plain,4,1,1,1,1\n\n2020-01-01,Plain,4,1,1,1,1\n{HEADER}\n,,,,,,\n",
    f'\N{BYTE ORDER MARK}{HEADER}\r\n2020-02-29,"North, ""Old"" Wing",-3,,"",007,"2"\r\n',
    f"\n{HEADER}\n2020-01-02, padded ,1,1,0,0,0\n1500-03-01,Ancient,1,1,0,0,0",
    'note,blood_ab,"blood_o",blood_b,blood_a,daily,hospital,date\n"a,b",1,2,3,4,10,Él,2019-12-31\n',
    "date,hospital,daily,blood_a,blood_b,blood_o\n2020-01-01,Short,3,1,1,1\n",
    f" {HEADER}\n2020-01-01,Spaced header,4,1,1,1,1\n",
    "\n".join(
        [
            HEADER,
            '2020-01-01,"Open quote,4,1,1,1,1',
            '2020-01-01,Open at the end,4,1,1,1,"1',
            "2020-01-01,Too few,4,1,1,1",
            "2020-01-01,Too many,4,1,1,1,1,",
            "2021-02-29,No such day,4,1,1,1,1",
            "0000-01-01,No such year,4,1,1,1,1",
            "2020-1-01,Short month,4,1,1,1,1",
            "2020-01-01 ,Padded date,4,1,1,1,1",
            "2020-01-01,Plus,+4,1,1,1,1",
            "2020-01-01,Fraction,4.0,1,1,1,1",
            "2020-01-01,Lone minus,-,1,1,1,1",
            "2020-01-01,Other digits,\N{ARABIC-INDIC DIGIT FOUR},1,1,1,1",
            f"2020-01-01,Too long,{'9' * 19},1,1,1,1",
            f"2020-01-01,Just fits,{'9' * 18},1,1,1,1",
            " ",
            "2020-01-01,Stray return,4,1,1,1,1\r",
        ]
    ),
]


def square(x, y, size=1.0):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def feature(geometry_type, coordinates, **properties):
    geometry = (
        {"coordinates": coordinates, "type": geometry_type} if geometry_type else None
    )
    return {"type": "Feature", "geometry": geometry, "properties": properties or None}


def feature_collection(*features, indent=None):
    return json.dumps(
        {"features": features, "type": "FeatureCollection"}, indent=indent
    )


GEOJSON_FILES = [
    None,
    "",
    "null",
    feature_collection(),
    feature_collection(feature("Polygon", [square(0, 0)], name="Cut off"))[:-5],
    feature_collection(feature("Polygon", [square(0, 0)], name="Followed"))
    + " and more",
    feature_collection(feature("Polygon", [square(0, 0)], name="Twice")) * 2,
    feature_collection(feature("Polygon", [square(0, 0)], name="Quoted")).replace(
        '"', "'"
    ),
    "["
    + feature_collection(feature("Polygon", [square(0, 0)], name="In a list"))
    + "]",
    json.dumps(feature("Polygon", [square(0, 0)], name="Bare")),
    json.dumps({"type": "FeatureCollection"}),
    json.dumps({"type": "FeatureCollection", "features": {"not": "a list"}}),
    feature_collection(
        feature("Polygon", [square(0, 0, 4), square(1, 1)], name='Él "Viejo"', id=7),
        feature("MultiPolygon", [[square(0, 0, 2)], [square(4, 0)[::-1]]], id="x"),
        feature(
            "Polygon", [[[*point, 9] for point in square(-1e-3, 2)]], name="Raised"
        ),
        feature("MultiPolygon", [[], [square(5, 5), []]], name="Partly empty"),
        feature("Polygon", [[[3, 4]]], name="One point"),
        indent=2,
    ),
    feature_collection(
        feature(None, None, name="No geometry"),
        feature("Point", [1, 2]),
        feature("MultiLineString", [square(0, 0)], name="Lines"),
        feature("Polygon", square(0, 0), name="Too shallow"),
        feature("Polygon", [[square(0, 0)]], name="Too deep"),
        feature("MultiPolygon", [square(0, 0)], name="Too shallow"),
        feature("MultiPolygon", [[square(0, 0)], square(2, 2)], name="Mixed depths"),
        feature("Polygon", []),
        feature("Polygon", [[]]),
        feature("Polygon", None),
        feature("Polygon", [[[1], [2]]], name="No y"),
        feature("Polygon", [[["1", "2"]]], name="Text"),
        feature("Polygon", [[[1, None]]], name="Null"),
        feature("Polygon", [square(0, 0), None], name="Null ring"),
        feature("Polygon", json.dumps([square(0, 0)]), name="Coordinates as text"),
        {
            **feature("Polygon", [square(8, 8)]),
            "properties": json.dumps({"name": "In text"}),
        },
        {
            "type": "Feature",
            "geometry": "none",
            "properties": {"name": "Geometry as text"},
        },
        {**feature("Polygon", [square(7, 7)]), "properties": ["not", "an", "object"]},
        None,
        5,
    ),
]

HOSPITAL_STATES = {
    "General": "Velmora",
    "general": "Ossuvane",
    "Généra1": "Ossuvane",
    'North, "Old" Wing': "Ossuvane",
    "Harbour Clinic": "Ossuvane",
    "Harbour  Clinics": "Tirrowen",
    "Two\nlines": "tirrowen",
    "Rare": "Nowhere",
    "Zeros": "Stillwater",
    "Stateless": None,
    "Silent": "Quiet",
    "": "(all)",
}
UNLISTED_HOSPITALS = [
    " GENERAL ",
    "Genral",
    "Harbor Clinik",
    "Far too different",
    "x",
    "\N{HOSPITAL}",
    None,
]


def make_edge_case_tables(seed=1):
    """Generate rows for every table, deterministically for a given ``seed``."""
    rng = random.Random(seed)

    def maybe_null(value, null_rate=0.05):
        return None if rng.random() < null_rate else value

    def random_date(start_date, num_days):
        return start_date + timedelta(rng.randrange(num_days))

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def make_visit(visit_date):
        donor_number = rng.randrange(260)
        edge_case_ids = [
            "",
            "  ",
            "d1",
            " D1",
            "D1 ",
            "d2 ",
            " d2",
            "é",
            "É",
            "～",
            "\N{HOSPITAL}",
        ]
        donor_id = rng.choices(
            [f"D{donor_number}", "WALK-IN", rng.choice(edge_case_ids)], [12, 7, 2]
        )[0]
        birth_year = rng.choices(
            [1950 + donor_number % 60, 1900, 2030, 1985, 1986], [20, 1, 1, 1, 1]
        )[0]
        return maybe_null(donor_id), maybe_null(visit_date), maybe_null(birth_year)

    def make_report(report_date, num_counts=8):
        names = [*HOSPITAL_STATES][:10] + ["", *UNLISTED_HOSPITALS]
        hospital = rng.choices(names, [60, 15, 15, 15, 15, 15, 4, 1, 15] + [2] * 9)[0]
        values = [0] if hospital == "Zeros" else [0, 1, 1, 2, 2, 3, 4] * 6 + [-2, 90]
        counts = [maybe_null(rng.choice(values), 0.1) for _ in range(num_counts)]
        return maybe_null(report_date, 0.02), hospital, *counts

    visit_ranges = [
        (date(2013, 11, 1), 500),
        (date(2018, 1, 1), 900),
        (date(2022, 6, 1), 700),
    ]
    visit_days = [random_date(*rng.choice(visit_ranges)) for _ in range(1100)] + [
        date(2024, 5, 1)
    ] * 60
    report_ranges = [
        (date(2022, 12, 1), 170),
        (date(2023, 8, 1), 60),
        (date(2023, 12, 1), 152),
    ]
    report_days = [random_date(*rng.choice(report_ranges)) for _ in range(1500)]
    first_arrival_time = datetime(2024, 3, 10, 2, 30)
    statuses = [200, 200, 503, 200, None, 200, 200, 200, 404]
    redelivered_days = [
        date(2023, 12, 31),
        date(2024, 5, 1),
        date(2024, 5, 2),
        date(2024, 6, 26),
    ]
    redelivered_days += [date(2024, 6, 27), date(2024, 9, 1), visit_days[0]]
    corrected_days = [
        date(2023, 3, 3),
        date(2023, 6, 15),
        date(2024, 4, 11),
        date(2024, 4, 12),
    ]
    corrected_days += [
        date(2024, 4, 26),
        date(2024, 4, 30),
        date(2024, 5, 16),
        date(2024, 5, 31),
    ]
    updates = [
        (update_id, rng.randint(1, 10), *make_report(rng.choice(corrected_days)))
        for update_id in range(-5, 300)
    ]
    updates += [(update[0] + 1000, *update[1:]) for update in updates[-40:]]

    cells = rng.sample([(x, y) for x in range(14) for y in range(8)], 45)
    geometries = [[[square(x, y)]] for x, y in cells] + [[[square(1.5, 1.5, 0.25)]]] * 3
    geometries += [None, [], [[]], [[[]]], [[[[20, 0], [21, 1], [22, 2], [20, 0]]]]]
    geometries += [[[square(30, 0, 4)[::-1], square(31, 1)], [square(40, 0)[:-1]]]]
    geometries += [[[square(32, 2, 0.5)]], [[square(-0.0, -0.0, -1.0)]]]
    geometries += [
        [None, [[[60, 0], None, [64, 0], [64, 4], [61, None], [], [60, 4]], None]]
    ]
    declared_states = ["Capital", "Ossuvane", "OSSUVANE", "Left out", None]
    return {
        "visits": with_duplicates(
            [*map(make_visit, visit_days), ("D9", date(2024, 5, 2), 1900)]
        ),
        "visit_deliveries": with_duplicates(
            [
                (rng.randint(1, 10), *make_visit(rng.choice(redelivered_days)))
                for _ in range(160)
            ]
        ),
        "deliveries": [
            (index + 1, first_arrival_time + timedelta(minutes=270 * index), status)
            for index, status in enumerate(statuses)
        ],
        "facility_daily": with_duplicates(
            [*map(make_report, report_days + [date(2024, 4, 30)] * 80)]
        ),
        "facility_updates": with_duplicates(updates),
        "facility_files": [
            (n, f"{n}.csv", text) for n, text in enumerate(CSV_FILES * 2)
        ],
        "facility_state": list(HOSPITAL_STATES.items()),
        "new_donors": with_duplicates(
            [make_report(report_date, 10) for report_date in report_days[:500]]
        ),
        "state_population": [
            ("Velmora", 2020, 1000),
            ("Velmora", 2023, None),
            ("Velmora", 2024, 1200),
            ("Ossuvane", 2023, 500),
            ("Tirrowen", 2010, 0),
        ],
        "state_shapes": [
            (0, "Capital", "0", None, None, [[square(1, 1)]]),
            (1, "Left out", "1", None, None, [[square(3, 3, 3)]]),
            (
                2,
                "Ossuvane",
                "2",
                None,
                None,
                [[square(0, 0, 4)[::-1], square(1, 1, 2)]],
            ),
            (
                3,
                "Tirrowen",
                "3",
                None,
                None,
                [[square(6, 0, 2)], [[[9, 0], [13, 4], [9, 8]]]],
            ),
            (4, "Tirrowen", "4", None, None, None),
            (5, "Stillwater", "5", None, None, []),
            (6, None, "6", None, None, [[square(0, 6)]]),
            (10, "Nowhere", "10", None, None, [[square(30, 0, 5)]]),
            (11, "Quiet", "11", None, None, [[square(50, 0)]]),
        ],
        "district_shapes": [
            (shape_id, rng.choice(declared_states), maybe_null("District"), geometry)
            for shape_id, geometry in zip(rng.sample(range(-20, 200), 200), geometries)
        ],
        "boundary_files": [
            (n, f"{n}.geojson", text) for n, text in enumerate(GEOJSON_FILES)
        ],
    }
