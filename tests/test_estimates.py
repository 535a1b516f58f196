"""Compare sketch estimates and samples with exact results."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import coalesce, col, floor, lit, make_date, when

from hemoline.catalog import discover_queries
from hemoline.plans.donors.panel import donor_panel
from hemoline.plans.donors.sketches import (
    estimate_distinct_donors,
    monthly_donor_sketches,
    estimate_year_overlap,
)
from hemoline.plans.quality.visit_faults import heavy_donor_ids
from hemoline.sources.store import Table
from hemoline.sources.tables import load
from tests.support import collect_sorted_rows, run_sql

QUERIES = discover_queries()
ELIGIBLE_VISITS_SQL = (
    "FROM visits WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65"
)


@pytest.fixture(params=["small_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def many_donors(spark):
    """Generate 200,000 donors in each of two years, with 50% overlap, to exceed sketch capacity."""
    year_offset = col("id") % 2
    donor_id = (floor(col("id") / 2) + 100_000 * year_offset).cast("string")
    visit_date = make_date(2020 + year_offset, lit(1), lit(1))
    return spark.range(400_000).select(
        donor_id.alias("donor_id"),
        visit_date.alias("visit_date"),
        lit(1990).alias("birth_date"),
    )


def test_distinct_donor_estimates_are_within_tolerance_at_every_grain(spark, data):
    ids_by_period = defaultdict(list)
    for donor_id, visit_date, _ in run_sql(ELIGIBLE_VISITS_SQL, data)[1]:
        for key in (
            ("month", f"{visit_date:%Y-%m}"),
            ("year", f"{visit_date:%Y}"),
            ("all", "all"),
        ):
            ids_by_period[key].append(donor_id)
    actual = collect_sorted_rows(QUERIES["approx_distinct_donors"](spark, data))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(ids)) for key, ids in ids_by_period.items()
    )
    for grain, period, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(ids_by_period[grain, period])), rel=0.03
        )


def test_estimates_are_unaffected_by_duplicates_and_row_order(many_donors):
    def collect_estimates(visits):
        return collect_sorted_rows(
            estimate_distinct_donors(monthly_donor_sketches(visits)), "period", "donors"
        )

    baseline = collect_estimates(many_donors.coalesce(1))
    assert baseline == collect_estimates(many_donors.union(many_donors).repartition(5))
    exact_counts = dict.fromkeys(["2020", "2020-01", "2021", "2021-01"], 200_000) | {
        "all": 300_000
    }
    assert dict(baseline) == pytest.approx(exact_counts, rel=0.03)


def test_year_overlap_is_exact_below_sketch_capacity(spark, data):
    donors_by_year = defaultdict(set)
    for donor_id, visit_date, _ in run_sql(ELIGIBLE_VISITS_SQL, data)[1]:
        donors_by_year[visit_date.year].add(donor_id)
    assert collect_sorted_rows(QUERIES["approx_year_overlap"](spark, data)) == [
        (
            earlier,
            later,
            len(donors_by_year[earlier]),
            len(donors_by_year[earlier] & donors_by_year[later]),
        )
        for earlier, later in combinations(sorted(donors_by_year), 2)
    ]


def test_year_overlap_is_within_tolerance_above_sketch_capacity(many_donors):
    (overlap,) = estimate_year_overlap(many_donors).collect()
    assert overlap[2:] == pytest.approx((200_000, 100_000), abs=3_000)


def test_heavy_hitter_counts_are_exact_down_to_just_under_one_percent(spark, data):
    reference_sql = """
        SELECT year(visit_date) AS y, donor_id, count(*) AS n, sum(n) OVER (PARTITION BY y) AS whole
        FROM visits WHERE donor_id IS NOT NULL AND visit_date IS NOT NULL
        GROUP BY y, donor_id QUALIFY n / whole >= 0.0095
    """
    assert collect_sorted_rows(QUERIES["heavy_donor_ids"](spark, data)) == sorted(
        run_sql(reference_sql, data)[1]
    )


def test_heavy_hitters_are_detected_above_sketch_capacity(many_donors):
    numeric_id = col("donor_id").cast("int")
    shared_id = when(numeric_id % 100 == 0, "heavy").when(
        numeric_id % 250 == 1, "light"
    )
    visits = many_donors.withColumn("donor_id", coalesce(shared_id, "donor_id"))
    actual = collect_sorted_rows(heavy_donor_ids(visits))
    assert [row[:2] for row in actual] == [(2020, "heavy"), (2021, "heavy")]
    assert all(2_000 <= row[2] <= 2_100 for row in actual)


def test_panel_samples_ten_percent_of_each_cohort_with_full_histories(
    spark, data, tmp_path
):
    _, donors = run_sql(
        f"SELECT donor_id, year(min(visit_date)), count(*) {ELIGIBLE_VISITS_SQL} GROUP BY 1",
        data,
    )
    panel = collect_sorted_rows(
        QUERIES["donor_panel_sample"](spark, data, str(tmp_path))
    )
    assert len(set(panel)) == len(panel) and set(panel) <= set(donors)
    cohort_sizes = Counter(year for _, year, _ in donors)
    quotas = {year: math.ceil(size / 10) for year, size in cohort_sizes.items()}
    assert Counter(year for _, year, _ in panel) == quotas

    def compute_repeat_rate(rows):
        return sum(count > 1 for *_, count in rows) / len(rows)

    assert compute_repeat_rate(panel) == pytest.approx(
        compute_repeat_rate(donors), abs=2 / math.sqrt(len(panel))
    )
    visit_counts = (
        Table(spark, f"{tmp_path}/donor_panel_visits")
        .read()
        .groupBy("donor_id")
        .count()
    )
    assert collect_sorted_rows(visit_counts) == [
        (donor_id, count) for donor_id, _, count in panel
    ]
    assert (
        collect_sorted_rows(donor_panel(load(spark, data, "visits").repartition(3)))
        == panel
    )
