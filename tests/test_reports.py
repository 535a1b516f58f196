"""Test the published reports against small, hand-calculated examples."""

import math

import pytest

from hemoline.functions.bands import Bands
from hemoline.plans.donors.visit_log import (
    filter_eligible_visits,
    compute_visit_frequency,
)
from hemoline.plans.reports.flows import flow_graph
from hemoline.plans.reports.latest_day import unpivot_crosstab, latest_day_crosstab
from hemoline.plans.reports.regional import panel_bounds, regional_totals
from hemoline.plans.reports.retention import (
    build_frequency_histogram,
    compute_frequency_mix,
    retention_mix,
)
from hemoline.plans.reports.trend import monthly_trend
from hemoline.rules import MapLayout
from tests.awkward import square
from tests.support import assert_same_rows, day, make_df, collect_sorted_rows

LAYOUT = MapLayout(
    left_out=(3,), renamed={0: "North"}, panels={"inset": ("South", "West")}
)


@pytest.fixture(scope="module")
def counts(spark):
    rows = [
        ("2023-01-31", "H1", 100, 25, 25, 25, 25),
        ("2023-02-01", "H1", 8, 2, 2, 3, 1),
        ("2024-03-11", "H1", 50, 10, 10, 25, 5),
        ("2024-03-12", "H1", 10, 2, 3, 4, 1),
        ("2024-04-29", "H2", 15, 5, 5, 5, None),
        ("2024-04-29", "Unlisted", 8, 2, 2, 2, 2),
        ("2024-04-29", "H4", 4, 1, 1, 1, 1),
        ("2024-04-30", "H1", 6, 1, 2, 3, 0),
        ("2024-04-30", "H3", 1, 1, 0, 0, 0),
    ]
    return make_df(
        spark, "facility_daily", [(day(date_str), *rest) for date_str, *rest in rows]
    )


@pytest.fixture(scope="module")
def lookup(spark):
    states = {"H1": "North", "H2": "North", "H3": "South", "H4": "Island"}
    return make_df(spark, "facility_state", states.items())


@pytest.fixture(scope="module")
def shapes(spark):
    geometries = {
        "Old North": [[square(0, 0, 2)]],
        "South": [[square(0, 0, 4), square(1, 1)]],
        "West": [[square(0, 0, 2)], [square(4, 0)[::-1]]],
        "Island": [[square(9, 9)]],
    }
    rows = [
        (pos, name, None, None, None, g)
        for pos, (name, g) in enumerate(geometries.items())
    ]
    return make_df(spark, "state_shapes", rows)


@pytest.fixture(scope="module")
def visits(spark):
    rows = [("once", "2024-04-30", 1994), ("aged 17", "2024-04-30", 2007)]
    rows += [("twice today", "2024-04-30", 2000)] * 2
    rows += [("seven times", f"{year}-04-30", 1959) for year in range(2018, 2025)]
    rows += [("turns 66", f"{year}-04-30", 1958) for year in range(2020, 2024)]
    rows += [("turns 66", "2024-05-01", 1958), ("ageless", "2024-04-30", None)]
    return make_df(
        spark,
        "visits",
        [(donor, day(date_str), birth_year) for donor, date_str, birth_year in rows],
    )


def test_regional_totals_use_50_day_window_and_shares_of_displayed_states(
    counts, lookup, shapes
):
    report = regional_totals(counts, lookup, shapes, layout=LAYOUT)
    assert set(collect_sorted_rows(report, "window_start", "window_end")) == {
        (day("2024-03-12"), day("2024-04-30"))
    }
    assert_same_rows(
        report.drop("window_start", "window_end").collect(),
        [
            (0, "North", 31, 96.88, 1.0, "main", 1.0, 1.0, "North\n31\n96.88%"),
            (1, "South", 1, 3.12, 0.0, "inset", 61 / 30, 61 / 30, "South\n1\n3.12%"),
            (2, "West", None, None, None, "inset", 1.7, 0.9, "West\nn/a\nn/a"),
        ],
    )


def test_panel_bounds_match_bounding_box_of_shapes(shapes):
    expected = [("inset", 2, 0, 0, 5, 4), ("main", 1, 0, 0, 2, 2)]
    assert collect_sorted_rows(panel_bounds(shapes, LAYOUT)) == expected
    assert collect_sorted_rows(panel_bounds(shapes, MapLayout())) == [
        ("main", 4, 0, 0, 10, 10)
    ]


def test_monthly_trend_covers_15_months_and_averages_over_reported_dates(counts):
    months = {row.month_end: row for row in monthly_trend(counts).collect()}
    assert (len(months), min(months), max(months)) == (
        15,
        day("2023-02-28"),
        day("2024-04-30"),
    )
    means = {
        str(month): row.daily for month, row in months.items() if row.daily is not None
    }
    assert means == {"2023-02-28": 8.0, "2024-03-31": 30.0, "2024-04-30": 17.0}
    assert months[day("2024-04-30")].blood_ab == 1.5


def test_flow_graph_assigns_sequential_node_ids_and_keeps_zero_weight_edges(
    counts, lookup
):
    nodes, edges = flow_graph(counts, lookup)
    labels = ["North", "South", "H1", "H3", "a", "ab", "b", "o"]
    assert collect_sorted_rows(nodes, "id", "label") == list(enumerate(labels))
    weights = {(source, target): n for source, target, *_, n in edges.collect()}
    assert (len(weights), weights[0, 2], weights[1, 3]) == (10, 6, 1)
    assert [weights[2, blood_type] for blood_type in (4, 5, 6, 7)] == [1, 0, 2, 3]


def test_age_limit_applies_per_visit(visits):
    assert filter_eligible_visits(visits).count() == 15
    assert dict(compute_visit_frequency(visits).collect()) == {
        "once": 1,
        "aged 17": 1,
        "twice today": 2,
        "seven times": 7,
        "turns 66": 4,
    }


def test_outer_ring_percentages_are_relative_to_repeat_donors(visits):
    assert collect_sorted_rows(retention_mix(compute_visit_frequency(visits))) == [
        ("inner", "One Time", 2, 40.0, "One Time (40.0%)"),
        ("inner", "Repeater", 3, 60.0, "Repeater (60.0%)"),
        ("outer", "1", 2, None, ""),
        ("outer", "2-3", 1, 33.3, "2-3 (33.3%)"),
        ("outer", "4-7", 1, 33.3, "4-7 (33.3%)"),
        ("outer", "8+", 1, 33.3, "8+ (33.3%)"),
    ]


def test_custom_band_edges_reclassify_donor_with_seven_donations(visits):
    custom_bands = Bands((1, 2, 4, 8, math.inf), ("1", "2-3", "4-7", "8+"))
    shares = dict(
        collect_sorted_rows(
            compute_frequency_mix(compute_visit_frequency(visits), custom_bands),
            "segment",
            "pct",
        )
    )
    assert (shares["1"], shares["4-7"], shares["8+"]) == (40.0, 40.0, 0.0)


def test_histogram_widens_range_for_single_distinct_value(spark):
    frequency = make_df(spark, "donation_count bigint", [(3,), (3,), (21,)])
    bins = collect_sorted_rows(build_frequency_histogram(frequency))
    assert (bins[0][1], bins[-1][2]) == (2.5, 3.5)
    assert [donors for *_, donors in bins] == [0] * 10 + [2] + [0] * 10


def test_latest_day_crosstab_counts_rows_on_latest_eligible_date(visits):
    cells = collect_sorted_rows(unpivot_crosstab(latest_day_crosstab(visits)))
    assert len(cells) == 36
    assert [cell for cell in cells if cell[-1]] == [
        ("17-24", "2-3 Donations", day("2024-04-30"), 2),
        ("30-34", "New Donor", day("2024-04-30"), 1),
        ("60-65", "8+ Donations", day("2024-04-30"), 1),
    ]


def test_latest_day_crosstab_accepts_custom_bands_and_age_limit(visits):
    age_bands = Bands((16, 40, 70), ("young", "old"), closed="right")
    frequency_bands = Bands((1, 5, math.inf), ("few", "5 or more"))
    report = latest_day_crosstab(visits, age_bands, frequency_bands, max_age=70)
    assert report.columns[-2:] == ["few", "5 or more"]
    assert collect_sorted_rows(report.drop("visit_date")) == [
        ("old", "01-05-2024", 0, 1),
        ("young", "01-05-2024", 0, 0),
    ]
