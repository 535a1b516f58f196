"""Daily job that ingests both datasets, then computes and publishes the four reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hemoline.jobs.reports import (
    donor_reports,
    build_facility_reports,
    summarise_reports,
)
from hemoline.jobs.visit_store import latest_period
from hemoline.plans.donors.visit_log import compute_visit_frequency
from hemoline.rules import ReportSettings
from hemoline.runtime.files import list_names
from hemoline.runtime.parallel import run_concurrently
from hemoline.runtime.workspace import materialize
from hemoline.sources.exports import stage_reports
from hemoline.sources.facility_csv import read_facility_csv
from hemoline.sources.geojson import read_boundaries
from hemoline.sources.incremental import NULL_PARTITION, DatePartitionedTable
from hemoline.sources.parquet_delivery import DeliveryError, read_delivery
from hemoline.sources.store import StagedWrite, Table, commit_all
from hemoline.sources.tables import GEOMETRY, SCHEMAS, table_path

_GEOJSON_MAP = "state_shapes.geojson"


def run_daily_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    counts_csv: str | None = None,
    multiline_csv: bool = False,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Overwrite both snapshots and the four reports in ``output_dir``, and return a summary.

    ``input_dir`` contains ``visits.parquet``, ``facility_state.parquet``, the state boundaries
    (``state_shapes.parquet`` or ``state_shapes.geojson``) and the counts (``facility_daily.csv``,
    unless overridden by ``counts_csv``). All six tables are staged before any is committed, so
    missing or malformed input changes nothing, and an interrupted run is recovered by rerunning.
    The summary is also appended to the ``runs`` table with the run date and time. Snapshots are
    partitioned by month, and each report is written as plain Parquet to ``reports/<name>``.
    """
    csv_path = counts_csv or f"{input_dir}/facility_daily.csv"
    counts, visits, lookup, shapes = run_concurrently(
        spark,
        lambda: read_facility_csv(spark, csv_path, multiline_csv),
        lambda: read_delivery(
            spark, table_path(input_dir, "visits"), SCHEMAS["visits"]
        ),
        lambda: _read_lookup(spark, input_dir),
        lambda: _read_map(spark, input_dir),
    )

    def stage_snapshot(name: str, df: DataFrame, date_column: str) -> StagedWrite:
        return DatePartitionedTable(
            spark, f"{output_dir}/snapshots/{name}", date_column, "month"
        ).stage(df)

    def stage_counts() -> tuple[StagedWrite, dict[str, StagedWrite]]:
        snapshot = stage_snapshot("facility_daily", counts, "report_date")
        recent_counts = snapshot.read(_get_required_months(snapshot.parts, settings))
        return snapshot, stage_reports(
            build_facility_reports(recent_counts, lookup, shapes, settings), output_dir
        )

    def stage_visits() -> tuple[StagedWrite, dict[str, StagedWrite]]:
        snapshot, frequency = run_concurrently(
            spark,
            lambda: stage_snapshot("visits", visits, "visit_date"),
            lambda: materialize(compute_visit_frequency(visits, settings.max_age)),
        )
        recent_visits = latest_period(snapshot.read, snapshot.parts, settings.max_age)
        return snapshot, stage_reports(
            donor_reports(recent_visits, frequency, settings), output_dir
        )

    (staged_counts, count_reports), (staged_visits, visit_reports) = run_concurrently(
        spark, stage_counts, stage_visits
    )
    staged_counts.commit()
    staged_visits.commit()
    published = commit_all(count_reports | visit_reports)
    summary = summarise_reports(
        published,
        staged_counts.read(_get_required_months(staged_counts.parts, settings)[-1:]),
    )
    now = datetime.now()
    audit_columns = {
        "run_date": lit(f"{now:%Y-%m-%d}"),
        "run_time": lit(f"{now:%H:%M}"),
    }
    return (
        Table(spark, f"{output_dir}/runs")
        .append(summary.withColumns(audit_columns))
        .drop(*audit_columns)
    )


def _get_required_months(partitions: list[str], settings: ReportSettings) -> list[str]:
    """Return the month partitions the reports need, plus one to show that earlier data exists."""
    lookback_months = max(settings.trend_months, settings.window_days // 28 + 2)
    return [month for month in partitions if month != NULL_PARTITION][
        -lookback_months - 1 :
    ]


def _read_map(spark: SparkSession, input_dir: str) -> DataFrame:
    if _GEOJSON_MAP in list_names(spark, input_dir):
        return read_boundaries(spark, f"{input_dir}/{_GEOJSON_MAP}")
    read_schema = f"feature_pos bigint, name string, geometry {GEOMETRY}"
    return read_delivery(spark, table_path(input_dir, "state_shapes"), read_schema)


def _read_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the state lookup, failing on duplicate hospitals that would double-count donations."""
    path = table_path(input_dir, "facility_state")
    lookup = read_delivery(spark, path, SCHEMAS["facility_state"])
    duplicate = lookup.groupBy("hospital").count().filter(col("count") > 1).first()
    if duplicate:
        raise DeliveryError(
            f"the lookup lists {duplicate['hospital']!r} more than once"
        )
    return lookup
