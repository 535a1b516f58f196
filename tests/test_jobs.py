"""Test the tables written by batch jobs, including after reruns, failures and invalid input.

The malformed files and deliveries here are synthetic test data.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from hemoline.catalog import discover_queries, writes_tables, get_reference_sql
from hemoline.jobs.daily_run import run_daily_reports
from hemoline.jobs.facility_store import FacilityStore
from hemoline.jobs.ingest import BoundaryIngestor, FacilityIngestor, ingest_visit_files
from hemoline.jobs.repair import repair_visit_log
from hemoline.jobs.revisions import facility_revision_history
from hemoline.jobs.visit_store import VisitStore, daily_control_totals
from hemoline.plans.donors.visit_log import compute_visit_frequency
from hemoline.rules import DONOR_TYPE_COLUMNS
from hemoline.sources.facility_csv import read_facility_csv, write_facility_csv
from hemoline.sources.geojson import read_boundaries
from hemoline.sources.parquet_delivery import DeliveryError
from hemoline.sources.store import Table
from hemoline.sources.tables import load, load_all
from tests.awkward import (
    HEADER,
    make_edge_case_tables,
    feature_collection,
    feature,
    square,
)
from tests.stops import inject_failure_at_each_commit
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    day,
    make_df,
    append_rows,
    collect_sorted_rows,
    write_tables,
)

QUERIES = discover_queries()
REPORTS = ("regional_totals", "monthly_trend", "retention_mix", "latest_day_crosstab")


def assert_matches_query(df, query_name, data_dir):
    assert_matches_sql(df, get_reference_sql(QUERIES[query_name]), data_dir)


@pytest.mark.parametrize(
    "content, complaint",
    [
        (None, "no CSV delivery"),
        ("", "lacks required columns"),
        ("date,hospital,daily\n2024-01-01,H,1\n", "lacks required columns: blood_a"),
        (f"{HEADER}\n2024-02-30,H,4,1,1,1,1\n", "malformed date"),
        (f"{HEADER}\n2024-01-01,H,four,1,1,1,1\n", "malformed daily"),
        (f"{HEADER},note\n2024-01-01,H,4,1,1\n", "FAILED_READ_FILE"),
    ],
)
def test_daily_run_commits_nothing_on_invalid_counts(
    spark, awkward_data, tmp_path, content, complaint
):
    if content is not None:
        (tmp_path / "counts.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        run_daily_reports(
            spark, awkward_data, f"{tmp_path}/out", f"{tmp_path}/counts.csv"
        )
    assert not list(tmp_path.glob("out/**/versions"))


def test_daily_run_rejects_duplicate_lookup_keys(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", facility_state=[("H", "North"), ("H", "South")]
    )
    (tmp_path / "in" / "facility_daily.csv").write_text(HEADER)
    with pytest.raises(DeliveryError, match="'H' more than once"):
        run_daily_reports(spark, data_dir, f"{tmp_path}/out")


def test_csv_reader_maps_columns_by_header_and_preserves_whitespace(spark, tmp_path):
    lines = [
        "blood_ab,note,hospital,blood_o,blood_b,blood_a,daily,date",
        '1,x," H,\t",2,3,,6,2024-01-02',
    ]
    (tmp_path / "counts.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    counts = read_facility_csv(spark, f"{tmp_path}/counts.csv")
    assert collect_sorted_rows(counts) == [
        (day("2024-01-02"), " H,\t", 6, None, 3, 2, 1)
    ]


def test_csv_round_trip_preserves_hospital_names(spark, tmp_path):
    names = [
        None,
        "",
        " ",
        "a\r\nb",
        "\r",
        "\n",
        "a\\",
        '\\"',
        '"',
        "\tx\t",
        "#1",
        "null",
        "\0",
    ]
    counts = make_df(spark, "facility_daily", [(None, name) for name in names])
    write_facility_csv(counts, f"{tmp_path}/counts")
    read_back = read_facility_csv(spark, f"{tmp_path}/counts", multiline=True)
    assert collect_sorted_rows(read_back) == collect_sorted_rows(counts)


def test_csv_ingestion_records_rejection_reasons_and_overwrites_on_rerun(
    spark, tmp_path
):
    ingestor = FacilityIngestor(spark, str(tmp_path))
    ingestor.replace(
        make_df(spark, "facility_files", [(1, "old.csv", f"{HEADER}\n,Old,,,,,\nbad")])
    )
    content = f'{HEADER}\n\n2020-01-01,H,4,1,1,1,1\n2020-01-01,H,4,1,x,1,1\n"open'
    ingestor.replace(
        make_df(
            spark, "facility_files", [(2, "a.csv", content), (3, "b.csv", "date\n1")]
        )
    )

    assert collect_sorted_rows(ingestor.counts()) == [
        (2, day("2020-01-01"), "H", 4, 1, 1, 1, 1)
    ]
    assert collect_sorted_rows(
        ingestor.quarantine(), "file_path", "line_no", "raw_line", "reason"
    ) == [
        ("a.csv", 4, "2020-01-01,H,4,1,x,1,1", "malformed blood_b"),
        ("a.csv", 5, '"open', "unclosed quote"),
        (
            "b.csv",
            2,
            "1",
            "header lacks hospital, daily, blood_a, blood_b, blood_o, blood_ab",
        ),
    ]


def test_boundary_ingestion_stores_2d_shapes_and_rejection_reasons(spark, tmp_path):
    polygon_3d = feature(
        "Polygon", [[[*point, 7] for point in square(0, 0)]], name="A", density=3
    )
    files = [
        (1, "a", feature_collection(feature("Point", [0, 0]), polygon_3d)),
        (2, "b", "{"),
    ]
    ingestor = BoundaryIngestor(spark, str(tmp_path))
    ingestor.replace(make_df(spark, "boundary_files", files))
    assert collect_sorted_rows(ingestor.shapes()) == [(1, 1, "A", [[square(0, 0)]])]
    assert collect_sorted_rows(
        ingestor.quarantine(), "file_path", "feature_pos", "reason"
    ) == [
        ("a", 0, "Point is not a polygon"),
        ("b", -1, "not a valid JSON object"),
    ]


def test_read_boundaries_loads_files_and_fails_if_any_is_malformed(spark, tmp_path):
    content = feature_collection(feature("Polygon", [square(0, 0)], name="A"), indent=1)
    (tmp_path / "map.geojson").write_text(content)
    shapes = read_boundaries(spark, str(tmp_path))
    assert collect_sorted_rows(shapes, "feature_pos", "name", "geometry") == [
        (0, "A", [[square(0, 0)]])
    ]
    (tmp_path / "cut_off.geojson").write_text(content[:-9])
    with pytest.raises(DeliveryError, match="cut_off.geojson: not a valid JSON"):
        read_boundaries(spark, str(tmp_path))


def test_snapshot_replacement_is_atomic(spark, tmp_path):
    store = VisitStore(spark, f"{tmp_path}/store")
    store.replace(make_df(spark, "visits", [("old", day("2001-01-01"), 1980)]))
    rows = [(" a", day("2024-01-01"), 1990)] * 2 + [(None, None, None)]
    visits = make_df(spark, "visits", rows)
    deliveries = {
        "good": visits.select(
            lit(1), visits.birth_date.cast("short"), "visit_date", "donor_id"
        ),
        "incomplete": visits.drop("birth_date"),
        "mistyped": visits.withColumn("birth_date", col("birth_date").cast("string")),
    }
    for name, delivery in deliveries.items():
        delivery.write.parquet(f"{tmp_path}/{name}")
    (tmp_path / "corrupt").write_text("not Parquet")

    store.replace_from(f"{tmp_path}/good")
    for name in ("missing", "incomplete", "mistyped", "corrupt"):
        with pytest.raises(DeliveryError):
            store.replace_from(f"{tmp_path}/{name}")
    assert collect_sorted_rows(store.read().drop("delivery_id")) == collect_sorted_rows(
        visits
    )


def test_visit_merges_are_order_independent_and_skip_unaffected_partitions(
    spark, awkward_data, tmp_path
):
    table_names = ("visits", "visit_deliveries", "deliveries")
    visits, incoming_visits, delivery_log = load_all(spark, awkward_data, *table_names)
    store = VisitStore(spark, str(tmp_path), period="month")
    store.replace(visits)
    unaffected_files = {
        path for path in store.read().inputFiles() if "part=2022-07" in path
    }
    for batch in ([7, 8, 9, 10], [1, 2, 3, 4, 5, 6], [2, 3, 8]):
        store.merge(
            incoming_visits.filter(col("delivery_id").isin(batch)), delivery_log
        )
        assert collect_sorted_rows(store.frequency()) == collect_sorted_rows(
            compute_visit_frequency(store.read())
        )

    assert_matches_query(
        daily_control_totals(store.read()), "merge_visit_deliveries", awkward_data
    )
    assert unaffected_files and unaffected_files <= set(store.read().inputFiles())
    has_null_date = isnull("visit_date")
    assert (
        store.read().filter(has_null_date).count()
        == visits.filter(has_null_date).count()
    )
    rejected = incoming_visits.filter(
        has_null_date | col("delivery_id").isin(3, 5, 9, 10)
    )
    assert collect_sorted_rows(
        store.quarantine.read().drop("reason")
    ) == collect_sorted_rows(rejected)


def test_facility_upserts_are_order_independent_and_idempotent(
    spark, awkward_data, tmp_path
):
    table_names = ("facility_daily", "facility_updates", "deliveries")
    counts, updates, delivery_log = load_all(spark, awkward_data, *table_names)
    store = FacilityStore(spark, str(tmp_path))
    store.start(counts)
    for batch_filter in (
        "update_id >= 150",
        "update_id < 150",
        "delivery_id IN (2, 3)",
    ):
        store.upsert(updates.filter(batch_filter), delivery_log)

    stored = store.read()
    assert_matches_query(
        stored.drop(*DONOR_TYPE_COLUMNS), "upsert_facility_counts", awkward_data
    )
    compared_columns = ("update_id", *DONOR_TYPE_COLUMNS)
    updated = stored.filter(isnotnull("update_id"))
    assert set(collect_sorted_rows(updated, *compared_columns)) <= set(
        collect_sorted_rows(updates, *compared_columns)
    )
    has_null_key = isnull("report_date") | isnull("hospital")
    assert collect_sorted_rows(store.keyless.read()) == collect_sorted_rows(
        counts.filter(has_null_key)
    )
    rejected = updates.filter(has_null_key | col("delivery_id").isin(3, 5, 9, 10))
    assert collect_sorted_rows(
        store.quarantine.read().drop("reason")
    ) == collect_sorted_rows(rejected)


@pytest.mark.parametrize("name", ["merge_visit_deliveries", "upsert_facility_counts"])
def test_merges_recover_from_failure_at_any_commit(spark, awkward_data, tmp_path, name):
    output_dir = str(tmp_path)
    result = inject_failure_at_each_commit(
        lambda: QUERIES[name](spark, awkward_data, output_dir), output_dir
    )
    assert_matches_query(result, name, awkward_data)


def test_every_job_is_idempotent(spark, awkward_data, tmp_path):
    def run_twice(name):
        results = (
            QUERIES[name](spark, awkward_data, f"{tmp_path}/{name}") for _ in range(2)
        )
        assert_same_rows(*(result.collect() for result in results))
        assert list(tmp_path.glob(f"{name}/**/versions")), f"{name} stored nothing"

    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                run_twice,
                [name for name, query in QUERIES.items() if writes_tables(query)],
            )
        )


def test_published_donor_tables_match_standalone_queries(spark, awkward_data, tmp_path):
    row_counts = dict(
        QUERIES["publish_donor_tables"](spark, awkward_data, str(tmp_path)).collect()
    )
    assert len(row_counts) == 6
    for name, row_count in row_counts.items():
        table = Table(spark, f"{tmp_path}/{name}").read()
        assert_matches_query(table, name, awkward_data)
        assert table.count() == row_count


def test_revision_history_matches_sql_with_small_partitions(spark, awkward_data):
    tables = load_all(spark, awkward_data, "facility_updates", "deliveries")
    history = facility_revision_history(*tables, task_rows=4)
    assert_matches_query(history, "facility_revision_history", awkward_data)


def test_visit_audit_routes_every_row_to_clean_or_quarantine(
    spark, awkward_data, tmp_path
):
    QUERIES["visit_log_audit"](spark, awkward_data, str(tmp_path))
    audited = Table(spark, f"{tmp_path}/audited_visits")
    assert collect_sorted_rows(audited.read().drop("verdict")) == collect_sorted_rows(
        load(spark, awkward_data, "visits")
    )
    clean_keys = collect_sorted_rows(audited.read(["clean"]), "donor_id", "visit_date")
    assert clean_keys and len(set(clean_keys)) == len(clean_keys)
    assert ("clean",) not in collect_sorted_rows(
        audited.read(["quarantine"]), "verdict"
    )


def test_count_audit_records_failed_checks_per_row(spark, tmp_path):
    monday = day("2024-01-01")
    tuesday = day("2024-01-02")
    rows = [
        (monday, "Sound", 4, 1, 1, 1, 1, 2, 1, 1),
        (None, "Sound", 5, 1, 1, 1, 1, None, 1, 1),
        (tuesday, None, 6, None, 1, 1, 1, 8, -1, -1),
        (tuesday, None, 7, 4, 1, 1, 1, 0, 0, 0),
    ]
    append_rows(tmp_path, "facility_daily", rows)
    QUERIES["facility_count_audit"](spark, str(tmp_path), f"{tmp_path}/out")
    invalid_reports = Table(spark, f"{tmp_path}/out/faulty_facility_reports").read()
    assert collect_sorted_rows(invalid_reports, "daily", "failed_checks") == [
        (5, ["undated", "blood_mismatch"]),
        (6, ["incomplete", "negative", "repeated_day"]),
        (7, ["type_mismatch", "repeated_day"]),
    ]


def test_sorted_visit_log_is_ordered_within_and_across_files(
    cramped_spark, awkward_data
):
    files = sorted(
        QUERIES["sorted_visit_log"](cramped_spark, awkward_data).inputFiles()
    )
    contents = (cramped_spark.read.parquet(path).collect() for path in files)
    positions = [row.row_pos for rows in contents for row in rows]
    assert len(files) > 1 and positions == list(
        range(len(make_edge_case_tables()["visits"]))
    )


def write_file(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


@pytest.mark.parametrize(
    "place, schema, row",
    [
        (0, "donor_id string, visit_date date", ("D", None)),
        (1, "donor_id string, visit_date date, birth_date string", ("D", None, "1990")),
        (2, "donor_id string, visit_date date", ("D", None)),
        (
            2,
            "donor_id string, visit_date string, birth_date int",
            ("D", "2024-02-30", 1990),
        ),
    ],
)
def test_single_invalid_file_fails_every_reader(spark, tmp_path, place, schema, row):
    data_dir = write_tables(tmp_path / "in")
    output_dir = f"{tmp_path}/out"
    (tmp_path / "in" / "facility_daily.csv").write_text(HEADER)
    valid_content = "visits", [("D", day("2024-01-01"), 1990)]
    for file_index in range(3):
        content = (schema, [row]) if file_index == place else valid_content
        write_file(
            tmp_path / "in" / "visits.parquet" / f"{file_index:03d}.parquet", *content
        )
    for job in (
        lambda: QUERIES["scan_parquet"](spark, data_dir),
        lambda: QUERIES["replace_snapshot"](spark, data_dir, output_dir),
        lambda: run_daily_reports(spark, data_dir, output_dir),
        lambda: ingest_visit_files(spark, f"{data_dir}/visits.parquet", output_dir),
    ):
        with pytest.raises(DeliveryError, match="_date"):
            job()
    assert not (tmp_path / "out").exists()


def test_visit_ingestion_unifies_mixed_schemas_and_directory_layouts(spark, tmp_path):
    visit_ts = datetime(2024, 1, 2, 23, 30)
    files = {
        "a [1].parquet": (
            "donor_id int, visit_date date, birth_date bigint",
            (7, visit_ts.date(), 1990),
        ),
        "sub/b.parquet": (
            "donor_id string, visit_date string, birth_date int",
            (" x", "2024-01-02"),
        ),
        "c.parquet": (
            "birth_date int, visit_date timestamp_ntz, donor_id string, more int",
            (1, visit_ts),
        ),
    }
    for name, (schema, row) in files.items():
        write_file(tmp_path / "in" / name, schema, [row])
    assert collect_sorted_rows(
        ingest_visit_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    ) == [
        (None, visit_ts.date(), 1, "timestamps"),
        (" x", visit_ts.date(), None, "text_dates"),
        ("7", visit_ts.date(), 1990, "number_ids"),
    ]

    visits = make_df(spark, "visits", [("A", visit_ts.date(), 1990), ("B", None, 1991)])
    visits.write.partitionBy("visit_date").parquet(f"{tmp_path}/by_date")
    ingested = ingest_visit_files(spark, f"{tmp_path}/by_date", f"{tmp_path}/out")
    assert collect_sorted_rows(ingested.drop("layout")) == collect_sorted_rows(visits)


def test_external_readers_see_only_latest_export_in_display_order(
    spark, awkward_data, tmp_path
):
    output_dir = str(tmp_path)
    inject_failure_at_each_commit(
        lambda: QUERIES["export_reports"](spark, awkward_data, output_dir),
        f"{output_dir}/report_history/monthly_trend",
    )
    retention_mix, trend = (
        pq.read_table(f"{output_dir}/reports/{name}") for name in REPORTS[2:0:-1]
    )
    assert retention_mix["segment"].to_pylist() == [
        "Repeater",
        "One Time",
        "2-3",
        "4-7",
        "8+",
        "1",
    ]
    months = trend["month_end"].to_pylist()
    assert len(months) > 15 and months == sorted(set(months))


def test_repair_reconciles_row_counts_and_is_idempotent(spark, small_data):
    visits = load(spark, small_data, "visits")
    repaired, quarantined = repair_visit_log(visits)
    assert (
        repaired.agg(F.sum("source_rows")).first()[0] + quarantined.count()
        == visits.count()
    )
    assert quarantined.drop("reason").exceptAll(visits).isEmpty()
    rerun_repaired, rerun_quarantined = repair_visit_log(
        repaired.select(*visits.columns)
    )
    assert rerun_quarantined.isEmpty() and collect_sorted_rows(
        rerun_repaired, *visits.columns
    ) == collect_sorted_rows(repaired, *visits.columns)


def test_row_counts_include_empty_donor_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, visits=[("D", day("2024-01-01"), 1990)])
    row_counts = dict(QUERIES["publish_donor_tables"](spark, data_dir).collect())
    assert (
        len(row_counts) == 6
        and row_counts["donor_summary"] == 1
        and row_counts["return_survival"] == 0
    )
