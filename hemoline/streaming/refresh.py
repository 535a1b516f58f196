"""Streaming jobs that refresh the published reports as deliveries arrive.

Each micro-batch is merged into the same stores that the batch jobs maintain. Merges are idempotent
and order-independent, so the result matches a single batch run over all the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, date_add

from hemoline.functions.numbers import percent
from hemoline.jobs.facility_store import FacilityStore
from hemoline.jobs.reports import donor_reports
from hemoline.jobs.visit_store import VisitStore, fingerprint, open_visit_store
from hemoline.operators.series import trailing_days_start
from hemoline.plans.reports.latest_day import unpivot_crosstab
from hemoline.plans.reports.regional import state_totals
from hemoline.plans.reports.trend import daily_totals, monthly_trend
from hemoline.rules import CORE_COUNTS, WINDOW_DAYS
from hemoline.runtime.workspace import create_temp_folder
from hemoline.sources.exports import report_history, stage_reports
from hemoline.sources.incremental import DEFAULT_PERIOD, Period
from hemoline.sources.store import Table, commit_all
from hemoline.sources.tables import load
from hemoline.streaming.runner import (
    DeliveryLog,
    process_available_deliveries,
    read_table_stream,
)


def refresh_donor_reports(
    visit_stream: DataFrame,
    load_delivered_visits: Callable[[], DataFrame],
    load_delivery_log: DeliveryLog,
    store: VisitStore,
    output_dir: str,
) -> DataFrame:
    """Merge a stream of visit deliveries into ``store`` and republish both donor reports.

    A delivery that reappears in a later batch with identical rows is skipped as a replay. If
    different rows arrive under its id, it is reloaded in full from ``load_delivered_visits``.
    Returns the published ``latest_day_crosstab``.
    """
    spark = store.spark
    merge_log = Table(
        spark, f"{output_dir}/merged_deliveries", "delivery_id bigint, content string"
    )
    crosstab = report_history(spark, output_dir, "latest_day_crosstab")

    def compute_fingerprints(df: DataFrame) -> DataFrame:
        return df.groupBy("delivery_id").agg(fingerprint().alias("content"))

    def get_rows_to_merge(batch_df: DataFrame) -> DataFrame:
        redelivered_df = compute_fingerprints(batch_df).join(
            merge_log.read().toDF("delivery_id", "before"), "delivery_id"
        )
        is_replay = bool_or(col("content") == col("before"))
        is_replay_by_id = dict(
            redelivered_df.groupBy("delivery_id").agg(is_replay).collect()
        )
        new_df = batch_df.filter(~col("delivery_id").isin(list(is_replay_by_id)))
        changed_ids = [
            delivery_id
            for delivery_id, replayed in is_replay_by_id.items()
            if not replayed
        ]
        return (
            new_df.union(
                load_delivered_visits().filter(col("delivery_id").isin(changed_ids))
            )
            if changed_ids
            else new_df
        )

    def publish_reports() -> None:
        recent_df = store.latest_period()
        reports = donor_reports(
            recent_df, store.frequency(recent_df), distribution=store.distribution()
        )
        commit_all(stage_reports(reports, output_dir))

    def process_batch(batch_df: DataFrame, delivery_log: DataFrame) -> None:
        visits_df = get_rows_to_merge(batch_df) if merge_log.exists() else batch_df
        store.merge(visits_df, delivery_log)
        merge_log.append(compute_fingerprints(visits_df))
        publish_reports()

    process_available_deliveries(
        visit_stream, load_delivery_log, output_dir, "donor_reports", process_batch
    )
    if not crosstab.exists():
        publish_reports()
    return crosstab.read()


def refresh_state_totals(
    update_stream: DataFrame,
    load_delivery_log: DeliveryLog,
    state_lookup: DataFrame,
    output_dir: str,
    window_days: int = WINDOW_DAYS,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Refresh each state's trailing total from a stream of facility updates.

    Each batch rewrites the affected partitions, then reads only the partitions within the window.
    """
    spark = update_stream.sparkSession
    store = FacilityStore(spark, f"{output_dir}/state_totals_store", period)
    report = report_history(spark, output_dir, "state_totals")

    def publish_report() -> None:
        recent_df = store.reports.read(store.reports.latest_parts(window_days))
        window_start = trailing_days_start(recent_df, "report_date", window_days)
        window_end = date_add(window_start, window_days).alias("window_end")
        share = percent(
            "total_donation", F.sum("total_donation").over(Window.partitionBy())
        )
        columns = ("state", window_end, "reports", "total_donation", share.alias("pct"))
        totals_df = (
            state_totals(recent_df, state_lookup, window_days)
            .select(*columns)
            .orderBy("state")
        )
        commit_all(stage_reports({"state_totals": totals_df}, output_dir))

    def process_batch(batch_df: DataFrame, delivery_log: DataFrame) -> None:
        store.upsert(batch_df, delivery_log)
        publish_report()

    process_available_deliveries(
        update_stream, load_delivery_log, output_dir, "state_totals", process_batch
    )
    if not report.exists():
        publish_report()
    return report.read()


def refresh_monthly_trend(
    update_stream: DataFrame,
    load_delivery_log: DeliveryLog,
    snapshot_df: DataFrame,
    output_dir: str,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Refresh the trend report by upserting a stream of updates on top of ``snapshot_df``.

    The report is built from a stored table of daily totals, in which each batch recomputes only the
    affected periods. ``snapshot_df`` is read only on the first run.
    """
    spark = update_stream.sparkSession
    store_dir = f"{output_dir}/monthly_trend_store"
    store = FacilityStore(spark, store_dir, period, CORE_COUNTS)
    daily_table = Table(spark, f"{store_dir}/daily_totals")
    report = report_history(spark, output_dir, "monthly_trend")
    if not store.reports.exists():
        # Rows with duplicate keys all count until an update replaces them, so store their sum.
        store.start(snapshot_df, repeats="sum")

    def publish_report(changed_partitions: list[str]) -> None:
        if daily_table.exists():
            is_stale = store.reports.part_of(col("report_date")).isin(
                changed_partitions
            )
            daily_table.replace(
                daily_table.read()
                .filter(~is_stale)
                .union(daily_totals(store.reports.read(changed_partitions)))
            )
        else:
            daily_table.replace(daily_totals(store.reports.read()))
        # Reports without a hospital cannot be updated, but still count towards the daily total.
        keyed_totals_df = daily_table.read()
        trend_df = monthly_trend(
            keyed_totals_df.union(store.keyless.read().select(*keyed_totals_df.columns))
        )
        commit_all(
            stage_reports({"monthly_trend": trend_df.orderBy("month_end")}, output_dir)
        )

    def process_batch(batch_df: DataFrame, delivery_log: DataFrame) -> None:
        publish_report(store.upsert(batch_df, delivery_log))

    process_available_deliveries(
        update_stream, load_delivery_log, output_dir, "monthly_trend", process_batch
    )
    if not report.exists():
        publish_report([])
    return report.read()


def refresh_on_arrival_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new visit deliveries and refresh the donor reports."""
    target_dir = output_dir or create_temp_folder(spark)
    crosstab_df = refresh_donor_reports(
        read_table_stream(spark, data_dir, "visit_deliveries", batch_bytes=None),
        lambda: load(spark, data_dir, "visit_deliveries"),
        lambda: load(spark, data_dir, "deliveries"),
        open_visit_store(spark, data_dir, target_dir),
        target_dir,
    )
    return unpivot_crosstab(crosstab_df)


def stream_regional_totals_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new facility updates and refresh each state's 49-day total."""
    return refresh_state_totals(
        read_table_stream(spark, data_dir, "facility_updates"),
        lambda: load(spark, data_dir, "deliveries"),
        load(spark, data_dir, "facility_state"),
        output_dir or create_temp_folder(spark),
    )


def stream_monthly_trend_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new facility updates and refresh the 15-month trend report."""
    return refresh_monthly_trend(
        read_table_stream(spark, data_dir, "facility_updates"),
        lambda: load(spark, data_dir, "deliveries"),
        load(spark, data_dir, "facility_daily"),
        output_dir or create_temp_folder(spark),
    )
