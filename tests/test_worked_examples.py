"""Small test cases with expected results calculated by hand, without the reference SQL."""

from datetime import timedelta

import pytest

from hemoline.catalog import discover_queries
from tests.support import day, collect_sorted_rows, write_tables

QUERIES = discover_queries()
MONDAY = day("2024-01-01")


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        QUERIES[name](spark, write_tables(tmp_path, **tables))
    )


def make_visits(**dates_by_donor):
    return [
        (donor, day(visit_date), 1990)
        for donor, dates in dates_by_donor.items()
        for visit_date in dates.split()
    ]


def make_yearly_visits(**years_by_donor):
    return make_visits(
        **{
            donor: " ".join(f"{year}-06-01" for year in years)
            for donor, years in years_by_donor.items()
        }
    )


def test_donor_lifecycle(run):
    visits = make_yearly_visits(A=[2020, 2020, 2021], B=[2020, 2023], C=[2021])
    # Columns: year, active, new, retained, reactivated, lapsed.
    assert run("donor_lifecycle", visits=visits) == [
        (2020, 2, 2, 0, 0, 0),
        (2021, 2, 1, 1, 0, 1),
        (2022, 0, 0, 0, 0, 2),
        (2023, 1, 0, 0, 1, 0),
    ]


def test_donor_base_projection(run):
    # The next-year return rate is 2/4 for active donor-years and 1/1 for inactive ones. In 2022,
    # A, B and D are active, C has been inactive for a year, and D is the only new donor.
    visits = make_yearly_visits(
        A=[2020, 2021, 2022], B=[2020, 2022], C=[2021], D=[2022], E=[2023]
    )
    projected = run("donor_base_projection", visits=visits)
    assert [row[:2] for row in projected] == [
        (year, n) for year in range(2023, 2033) for n in range(4)
    ]
    assert [row[2] for row in projected[:12]] == pytest.approx(
        [3.5, 1.5, 0, 0] + [4.25, 1.75, 0, 0] + [4.875, 2.125, 0, 0]
    )


def test_return_survival(run):
    # At the end of the log, C is censored at 20 days and D at exactly B's time to return.
    visits = make_visits(
        A="2024-01-01 2024-01-01 2024-01-11 2024-01-12",
        B="2024-01-01 2024-01-31",
        C="2024-01-11",
        D="2024-01-01",
    )
    assert run("return_survival", visits=visits) == [
        (2024, 10, 4, 1, pytest.approx(3 / 4)),
        (2024, 30, 2, 1, pytest.approx(3 / 8)),
    ]


def test_active_donor_base(run):
    months = run(
        "active_donor_base",
        visits=make_visits(A="2023-01-31", B="2023-02-01 2024-03-01"),
    )
    assert (months[0][0], months[-1][0]) == (day("2023-01-31"), day("2024-03-31"))
    expected = [
        (1, 1, 1),
        (1, 2, 2),
        *[(0, 2, 2)] * 10,
        (0, 1, 2),
        (0, 0, 2),
        (1, 1, 2),
    ]
    assert [row[1:] for row in months] == expected


def test_donors_coming_due(run):
    # The log ends on 1 March. A is due on that day, B the day after, and C 56 days later.
    weeks = run(
        "donors_coming_due",
        visits=make_visits(A="2024-01-05", B="2024-01-06", C="2024-03-01"),
    )
    assert len(weeks) == 8 * 4
    assert [row for row in weeks if row[2]] == [
        (day("2024-03-02"), "New Donor", 1),
        (day("2024-04-20"), "New Donor", 1),
    ]


def test_facility_level_shifts(run):
    series = {
        "Step": [10] * 30 + [16] * 30,
        "Flat": [5] * 60,
        "Short": [1] * 28 + [9] * 27,
    }
    counts = [
        (MONDAY + timedelta(2 * n), hospital, value)
        for hospital, values in series.items()
        for n, value in enumerate(values)
    ]
    assert run("facility_level_shifts", facility_daily=counts) == [
        ("Flat", MONDAY + timedelta(56), 5, 5),
        ("Step", MONDAY + timedelta(60), 10, 16),
    ]


def test_facility_outlier_days(run):
    # Mondays have median 21 and deviations 18, 3, 1, 1, 1, 3, 5, 19. Tuesdays have too few samples.
    mondays = [3, 18, 20, 20, 22, 24, 26, 40]
    tuesdays = [5] * 6 + [500]
    counts = [
        (MONDAY + timedelta(7 * week + weekday), "H", value)
        for weekday, values in enumerate((mondays, tuesdays))
        for week, value in enumerate(values)
    ]
    assert run("facility_outlier_days", facility_daily=counts) == [
        ("H", MONDAY + timedelta(49), 40, 21, 3, pytest.approx(19 / 3))
    ]


def test_delivery_changes(run):
    donors_by_delivery = {1: ["A", None, "B"], 2: ["X"], 3: ["B", "B"]}
    changes = run(
        "delivery_changes",
        visits=[(donor, MONDAY, 1990) for donor in ("A", "A", None)],
        visit_deliveries=[
            (delivery_id, donor, MONDAY, 1990)
            for delivery_id, donors in donors_by_delivery.items()
            for donor in donors
        ],
        deliveries=[(1, None, 200), (2, None, 503), (3, None, 200)],
    )
    # Columns: delivery, date, previous delivery, added, removed, unchanged.
    assert changes == [(1, MONDAY, None, 1, 1, 2), (3, MONDAY, 1, 1, 2, 1)]


def test_impute_blood_counts(run):
    # The complete row gives weights A=6 and B=2; the row with a negative count is not complete.
    counts = [
        (MONDAY, "H", 9, 5, 1, 2, 1),
        (MONDAY, "H", 0, 50, -50, 0, 0),
        (MONDAY, "H", 12, None, None, 3, 1),
        (None, "H", 2, 1, 1, 1, None),
    ]
    assert run("impute_blood_counts", facility_daily=counts) == [
        (None, "H", "ab", 0),
        (MONDAY, "H", "a", 6),
        (MONDAY, "H", "b", 2),
    ]


def test_donations_per_capita(run):
    reports = [
        (2019, "H", 4),
        (2021, "H", 4),
        (2021, "G", 2),
        (2021, "Unlisted", 9),
        (2022, "H", None),
    ]
    rates = run(
        "donations_per_capita",
        facility_daily=[
            (day(f"{year}-05-01"), hospital, donations)
            for year, hospital, donations in reports
        ],
        facility_state=[("H", "North"), ("G", "North")],
        state_population=[
            ("North", 2020, 2000),
            ("North", 2021, 0),
            ("North", 2022, 4000),
        ],
    )
    assert rates == [
        ("North", 2019, 4, None, None, None),
        ("North", 2021, 6, 2020, 2000, 3),
        ("North", 2022, 0, 2022, 4000, 0),
    ]
