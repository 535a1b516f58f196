"""Test the physical plan properties that determine whether a query scales."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from hemoline.catalog import discover_queries
from tests.support import day, append_rows, write_tables

QUERIES = discover_queries()
NUMPY_QUERIES = {"land_masses", "seasonal_adjustment", "simplify_boundaries"}
FACT_TABLES = (
    "visits|visit_deliveries|facility_daily|facility_updates|new_donors|district_shapes"
)
PRE_AGGREGATED_QUERIES = [
    "blood_type_mix",
    "donations_per_capita",
    "donor_id_variants",
    "join_dimension",
    "new_donor_age_trend",
    "regional_totals",
    "share_of_subtotal",
    "state_age_estimate",
    "sum_edges",
]
TRAILING_WINDOW_QUERIES = [
    "donors_ageing_out",
    "month_over_month_change",
    "monthly_trend",
    "regional_totals",
    "top_facilities",
    "unexpired_supply",
]

written_plans = defaultdict(list)


def get_explain_string(df, mode="simple"):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


@pytest.fixture(scope="module", autouse=True)
def record_the_plan_of_every_write():
    """Record the plan of each Parquet write, keyed by a tag in the session config.

    Streaming queries copy their session's config, so the tag also propagates to their writes.
    """
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        tag = writer._spark.conf.get("test.mark", "simple unmarked")
        written_plans[tag].append(get_explain_string(writer._df, tag.split()[0]))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield


def plan_of(spark, data_dir, name, mode="simple", *output_dir):
    """Return the concatenated plans of a query's table writes and its final result."""
    session = spark.newSession()
    tag = f"{mode} {uuid4()}"
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    session.conf.set(threshold_key, spark.conf.get(threshold_key))
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    session.conf.set("test.mark", tag)
    result = QUERIES[name](session, data_dir, *output_dir)
    return "".join([*written_plans.pop(tag, []), get_explain_string(result, mode)])


@pytest.fixture(scope="module")
def all_plans(spark, data_root):
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(plan_of, spark, f"{data_root}/sf0.001", name)
            for name in QUERIES
        }


@pytest.mark.parametrize("name", QUERIES)
def test_no_cross_joins_unexpected_udfs_or_raw_facts_in_single_partition(
    all_plans, name
):
    plan = all_plans[name].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert bool(re.search("InArrow|InPandas|ArrowEvalPython", plan)) == (
        name in NUMPY_QUERIES
    )
    for match in re.finditer(r"Exchange SinglePartition|Coalesce 1\b", plan):
        operators, _, scan = plan[match.end() :].partition("FileScan")
        scans_fact_table = re.search(
            rf"/({FACT_TABLES})\.parquet", scan.partition("\n")[0]
        )
        assert not scans_fact_table or re.search("Aggregate|TakeOrdered", operators)


@pytest.mark.parametrize("name", PRE_AGGREGATED_QUERIES)
def test_facts_are_partially_aggregated_before_first_shuffle(
    cramped_spark, data_root, name
):
    plan = plan_of(cramped_spark, f"{data_root}/sf0.001", name)
    scans = list(re.finditer(rf"FileScan.*/({FACT_TABLES})\.parquet", plan))
    assert scans
    for scan in scans:
        assert "partial_" in plan[: scan.start()].rpartition("Exchange")[2]


def test_single_day_delivery_scans_only_affected_and_latest_partitions(spark, tmp_path):
    visits = [
        (f"D{month}", day(f"2023-{month:02d}-05"), 1990) for month in range(1, 13)
    ]
    data_dir = write_tables(
        tmp_path / "data", visits=visits, deliveries=[(1, None, 200)]
    )
    QUERIES["refresh_on_arrival"](spark, data_dir, f"{tmp_path}/out")
    append_rows(data_dir, "visit_deliveries", [(1, "D1", day("2023-03-09"), 1990)])
    plan = plan_of(
        spark, data_dir, "refresh_on_arrival", "formatted", f"{tmp_path}/out"
    )
    scans = re.findall(r"Location.*visit_log.*", plan)
    assert {scan.rpartition("table_part=")[2] for scan in scans} == {
        "2023-03-01]",
        "2023-12-01]",
    }


@pytest.mark.parametrize("name", TRAILING_WINDOW_QUERIES)
def test_trailing_window_filter_is_pushed_down_and_columns_are_pruned(
    spark, small_data, name
):
    plan = plan_of(spark, small_data, name, "formatted")
    assert re.search(r"GreaterThanOrEqual\((report|visit)_date,ScalarSubquery", plan)
    assert "donations_regular" not in plan


def test_lookup_is_broadcast_only_below_threshold(spark, cramped_spark, small_data):
    assert "BroadcastHashJoin" in plan_of(spark, small_data, "blood_type_long")
    salted = plan_of(cramped_spark, small_data, "blood_type_long")
    assert "Broadcast" not in salted and re.search(
        r"hashpartitioning\(hospital#\d+, _salt", salted
    )


@pytest.mark.parametrize(
    "name", ["retention_mix", "cohort_retention", "retention_mix_history"]
)
def test_donor_histories_shuffle_once_after_partial_aggregation(
    spark, small_data, name
):
    plan = plan_of(spark, small_data, name)
    (shuffle_input,) = re.findall(r"Exchange hashpartitioning\(donor_id.*\n(.*)", plan)
    assert re.search("partial_|Partial", shuffle_input)


def test_unused_donor_history_columns_are_pruned(spark, small_data):
    plan = plan_of(spark, small_data, "spaced_visit_counts")
    assert plan.count("FileScan") == 1 and "max(" not in plan


def test_latest_day_filter_is_pushed_down(spark, small_data):
    plan = plan_of(spark, small_data, "latest_day_crosstab", "formatted")
    assert "EqualTo(visit_date,ScalarSubquery" in plan


def test_filter_on_parsed_files_does_not_duplicate_parsing(spark, small_data):
    assert plan_of(spark, small_data, "scan_csv").count("split(raw_line") == 1
    assert plan_of(spark, small_data, "scan_geojson").count("RLIKE") == 1
