"""Streaming results match a batch run regardless of input batching, ordering or interruptions."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from hemoline.catalog import discover_queries, get_reference_sql
from hemoline.jobs.ingest import FacilityIngestor
from hemoline.jobs.visit_store import VisitStore, daily_control_totals
from hemoline.plans.donors.visit_log import compute_visit_frequency
from hemoline.plans.reports.retention import retention_mix
from hemoline.sources.store import Table
from hemoline.sources.tables import CHECK_SETTING, load
from hemoline.sources.text_files import read_text_files
from hemoline.streaming.csv_intake import load_arriving_files
from hemoline.streaming.runner import read_table_stream
from hemoline.streaming.running_totals import track_donor_counts
from tests.awkward import HEADER, make_edge_case_tables
from tests.stops import inject_failure_at_each_commit
from tests.support import (
    assert_matches_sql,
    day,
    append_rows,
    collect_sorted_rows,
    write_tables,
)

QUERIES = discover_queries()

STREAMED_TABLE = {
    "refresh_on_arrival": "visit_deliveries",
    "stream_csv_intake": "facility_files",
    "stream_distinct_visits": "visit_deliveries",
    "stream_donor_counts": "visit_deliveries",
    "stream_monthly_trend": "facility_updates",
    "stream_regional_totals": "facility_updates",
    "stream_reporting_spells": "facility_updates",
    "stream_short_interval_alerts": "visit_deliveries",
    "stream_weekly_new_donors": "new_donors",
}


def make_out_of_order_batches(table, rows):
    """Split rows into three out-of-order batches, replaying the first if the rows have an ID."""
    if table == "new_donors":
        return [rows[offset::3] for offset in range(3)]
    return [[row for row in rows if row[0] % 3 == bucket] for bucket in (2, 0, 1, 2)]


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    """Run each stream in batches with injected failures; yield futures of (result, output dir)."""

    def run_with_failures(name, base_dir):
        table = STREAMED_TABLE[name]
        tables = make_edge_case_tables()
        batches = make_out_of_order_batches(table, tables.pop(table))
        data_dir = write_tables(base_dir / "data", **tables)
        output_dir = f"{base_dir}/out"
        for batch_index, batch in enumerate(batches):
            append_rows(data_dir, table, batch)
            if batch_index < 2:
                result_df = inject_failure_at_each_commit(
                    lambda: QUERIES[name](spark, data_dir, output_dir), output_dir
                )
            else:
                result_df = QUERIES[name](spark, data_dir, output_dir)
        return result_df, output_dir

    with ThreadPoolExecutor(len(STREAMED_TABLE)) as pool:
        base_dirs = {name: tmp_path_factory.mktemp(name) for name in STREAMED_TABLE}
        yield {
            name: pool.submit(run_with_failures, name, base_dir)
            for name, base_dir in base_dirs.items()
        }


def test_interrupted_csv_intake_stores_each_line_exactly_once(
    spark, interrupted_runs, awkward_data
):
    _, output_dir = interrupted_runs["stream_csv_intake"].result()
    outcomes_df = FacilityIngestor(spark, output_dir).outcomes()
    assert_matches_sql(
        outcomes_df, get_reference_sql(QUERIES["ingest_facility_csv"]), awkward_data
    )


def test_refresh_republishes_retention_report(spark, interrupted_runs):
    _, output_dir = interrupted_runs["refresh_on_arrival"].result()
    expected_df = retention_mix(
        compute_visit_frequency(VisitStore(spark, output_dir).read())
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/reports/retention_mix")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("name", ["refresh_on_arrival", "merge_visit_deliveries"])
def test_delivery_split_across_files_and_directories_is_fully_merged(
    spark, awkward_data, tmp_path, name
):
    tables = make_edge_case_tables()
    output_dir = f"{tmp_path}/out"
    delivery_rows = tables.pop("visit_deliveries")
    data_dir = write_tables(tmp_path / "data", **tables)
    validating_session = spark.newSession()
    validating_session.conf.set(CHECK_SETTING, "true")
    for offset, subdir in enumerate(("", "north", "north", "south/late")):
        append_rows(data_dir, "visit_deliveries", delivery_rows[offset::4], subdir)
        if offset >= 2:
            result_df = QUERIES[name](validating_session, data_dir, output_dir)

    assert_matches_sql(result_df, get_reference_sql(QUERIES[name]), awkward_data)
    store = VisitStore(spark, output_dir)
    merge_sql = get_reference_sql(QUERIES["merge_visit_deliveries"])
    assert_matches_sql(daily_control_totals(store.read()), merge_sql, awkward_data)
    assert store.quarantine.read().filter("delivery_id = 3").count() == sum(
        row[0] == 3 for row in delivery_rows
    )


def test_trend_store_contains_every_report_key(spark, interrupted_runs, awkward_data):
    _, output_dir = interrupted_runs["stream_monthly_trend"].result()
    keys_df = (
        load(spark, awkward_data, "facility_daily")
        .select("report_date", "hospital")
        .dropna()
    )
    stored_df = Table(spark, f"{output_dir}/monthly_trend_store/facility_counts").read()
    assert set(collect_sorted_rows(keys_df)) <= set(
        collect_sorted_rows(stored_df, *keys_df.columns)
    )


def test_only_streamed_donors_are_tracked(spark, interrupted_runs):
    result_df, output_dir = interrupted_runs["stream_donor_counts"].result()
    tracked_df = (
        Table(spark, f"{output_dir}/donor_counts").read().select("donor_id").distinct()
    )
    assert collect_sorted_rows(tracked_df) == collect_sorted_rows(result_df, "donor_id")
    assert not os.path.exists(f"{output_dir}/checkpoints/donor_counts/state")


def test_logging_delivery_processes_pending_rows_without_new_stream_input(
    spark, awkward_data, tmp_path
):
    def check_stream(name):
        tables = make_edge_case_tables()
        output_dir = f"{tmp_path}/{name}/out"
        delivery_log = tables.pop("deliveries")
        data_dir = write_tables(
            tmp_path / name / "data", **tables, deliveries=delivery_log[::2]
        )
        QUERIES[name](spark, data_dir, output_dir)
        append_rows(data_dir, "deliveries", delivery_log[1::2])
        result_df = inject_failure_at_each_commit(
            lambda: QUERIES[name](spark, data_dir, output_dir), f"{output_dir}/pending"
        )
        assert_matches_sql(result_df, get_reference_sql(QUERIES[name]), awkward_data)

    delivery_tables = ("visit_deliveries", "facility_updates")
    with ThreadPoolExecutor(7) as pool:
        list(
            pool.map(
                check_stream,
                [
                    name
                    for name, table in STREAMED_TABLE.items()
                    if table in delivery_tables
                ],
            )
        )


def test_delivery_arriving_during_store_initialization_is_processed(
    spark, tmp_path, monkeypatch
):
    def replace_then_append_delivery(store, visits_df):
        original_replace(store, visits_df)
        append_rows(data_dir, "deliveries", [(1, None, 200)])
        append_rows(data_dir, "visit_deliveries", [(1, "D", day("2024-01-01"), 1990)])

    data_dir = write_tables(tmp_path)
    original_replace = VisitStore.replace
    monkeypatch.setattr(VisitStore, "replace", replace_then_append_delivery)
    assert (
        sum(
            row.visits
            for row in QUERIES["refresh_on_arrival"](spark, data_dir).collect()
        )
        == 1
    )


def test_backlog_is_processed_in_multiple_micro_batches(spark, awkward_data, tmp_path):
    tables = make_edge_case_tables()
    data_dir = str(tmp_path / "data")
    for offset in range(3):
        append_rows(data_dir, "visit_deliveries", tables["visit_deliveries"][offset::3])
    counts_df = track_donor_counts(
        load(spark, awkward_data, "visits"),
        read_table_stream(spark, data_dir, "visit_deliveries", batch_bytes=1),
        lambda: load(spark, awkward_data, "deliveries"),
        str(tmp_path),
    )
    assert_matches_sql(
        counts_df, get_reference_sql(QUERIES["stream_donor_counts"]), awkward_data
    )
    assert Table(spark, f"{tmp_path}/donor_counts").version() == 3


def test_late_report_merges_two_reporting_spells(spark, tmp_path):
    def append_and_get_spells(*dates):
        append_rows(
            data_dir, "facility_updates", [(int(d[-2:]), 1, day(d), "H") for d in dates]
        )
        return collect_sorted_rows(
            QUERIES["stream_reporting_spells"](spark, data_dir, f"{tmp_path}/out")
        )

    data_dir = write_tables(tmp_path / "data", deliveries=[(1, None, 200)])
    assert [
        spell[-1] for spell in append_and_get_spells("2024-01-01", "2024-01-29")
    ] == [True, False]
    assert append_and_get_spells("2024-01-15") == [
        ("H", day("2024-01-01"), day("2024-01-29"), 3, False)
    ]


def test_late_visit_updates_alert_two_months_later(spark, tmp_path):
    def append_and_get_alerts(*dates):
        append_rows(
            data_dir,
            "visit_deliveries",
            [(1, "D", day(visit_date)) for visit_date in dates],
        )
        alerts_df = QUERIES["stream_short_interval_alerts"](
            spark, data_dir, f"{tmp_path}/out"
        )
        return [
            (str(visit_date), gap_days)
            for visit_date, gap_days in collect_sorted_rows(
                alerts_df, "visit_date", "gap_days"
            )
        ]

    data_dir = write_tables(tmp_path / "data", deliveries=[(1, None, 200)])
    assert append_and_get_alerts("2023-11-09", "2024-01-02", "2024-03-01") == [
        ("2024-01-02", 54)
    ]
    assert append_and_get_alerts("2024-01-06") == [
        ("2024-01-02", 54),
        ("2024-01-06", 4),
        ("2024-03-01", 55),
    ]
    assert append_and_get_alerts("2024-01-31")[-2:] == [
        ("2024-01-31", 25),
        ("2024-03-01", 30),
    ]


def test_file_stream_loads_new_files_regardless_of_modification_time(spark, tmp_path):
    def ingest_and_get_totals():
        files_df = read_text_files(spark, str(landing_dir), streaming=True)
        return collect_sorted_rows(
            load_arriving_files(files_df, f"{tmp_path}/out"), "total_donation"
        )

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "new.csv").write_text(f"{HEADER}\n2020-01-01,H,4,1,1,1,1\n")
    assert ingest_and_get_totals() == ingest_and_get_totals() == [(4,)]
    (landing_dir / "archived.csv").write_text(f"{HEADER}\n2016-01-01,H,9,6,1,1,1\n")
    os.utime(landing_dir / "archived.csv", (1.5e9, 1.5e9))
    assert ingest_and_get_totals() == [(4,), (9,)]
