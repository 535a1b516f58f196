"""Validation, change detection and timeliness metrics for data deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lag,
    least,
    lit,
    max_by,
    min_by,
    when,
)

from hemoline.functions.bands import first_match
from hemoline.functions.dates import clock_text, day_text
from hemoline.functions.numbers import or_zero, percent, total
from hemoline.functions.records import explode_records, make_struct
from hemoline.operators.joins import join_lookup
from hemoline.operators.summaries import drop_null_keys
from hemoline.rules import ACCEPTED_STATUS, DAILY_RUN_TIME
from hemoline.runtime.workspace import materialize
from hemoline.sources.tables import load_all


def filter_accepted_rows(df: DataFrame, deliveries: DataFrame, *keys: str) -> DataFrame:
    """Return rows from successfully downloaded deliveries where all ``keys`` are non-null."""
    successful_ids = _get_successful_delivery_ids(deliveries)
    return join_lookup(
        drop_null_keys(df, *keys), successful_ids, "delivery_id", how="left_semi"
    )


def filter_rejected_rows(df: DataFrame, deliveries: DataFrame, *keys: str) -> DataFrame:
    """Return the rows excluded by ``filter_accepted_rows``, each with a rejection ``reason``."""
    successful_ids = _get_successful_delivery_ids(deliveries).withColumn(
        "succeeded", lit(True)
    )
    reasons = [(isnull("succeeded"), "delivery not accepted")]
    reasons += [(isnull(key), f"no {key}") for key in keys]
    with_status = join_lookup(df, successful_ids, "delivery_id", how="left")
    return drop_null_keys(
        with_status.select(*df.columns, first_match(reasons).alias("reason")), "reason"
    )


def split_by_log(df: DataFrame, deliveries: DataFrame) -> list[DataFrame]:
    """Split rows into those with and without a delivery log entry, regardless of its status."""
    logged_ids = deliveries.select("delivery_id")
    splits = (
        join_lookup(df, logged_ids, "delivery_id", how=how)
        for how in ("left_semi", "left_anti")
    )
    return [split.select(*df.columns) for split in splits]


def delivery_changes(
    visits: DataFrame, delivered_visits: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Count added, removed and unchanged rows per delivery and date against the previous version.

    Each row is joined to every comparison in which it is the new or old version, so a single
    aggregation by donor and birth year computes all diffs. Dates with no delivery are excluded.
    """
    accepted_visits = filter_accepted_rows(delivered_visits, deliveries, "visit_date")
    previous_id = lag("delivery_id").over(
        Window.partitionBy("visit_date").orderBy("delivery_id")
    )
    comparisons = accepted_visits.select("delivery_id", "visit_date").distinct()
    version_structs = (
        make_struct(
            version=make_struct(day=col("visit_date"), source=col(source_col)),
            is_new=is_new,
        )
        for source_col, is_new in (
            ("delivery_id", True),
            ("previous_delivery_id", False),
        )
    )
    comparison_lookup = comparisons.withColumn(
        "previous_delivery_id", previous_id
    ).select("*", explode_records(version_structs))

    # The stored visit log is the baseline and has a null delivery ID; a struct key is null-safe.
    versioned_visits = accepted_visits.unionByName(
        visits, allowMissingColumns=True
    ).select(
        make_struct(day=col("visit_date"), source=col("delivery_id")).alias("version"),
        "donor_id",
        "birth_date",
    )
    comparison_keys = ("delivery_id", "visit_date", "previous_delivery_id")
    unchanged_count = least("new", "old")
    return (
        join_lookup(versioned_visits, materialize(comparison_lookup), "version")
        .groupBy(*comparison_keys, "donor_id", "birth_date")
        .agg(count_if("is_new").alias("new"), count_if(~col("is_new")).alias("old"))
        .groupBy(*comparison_keys)
        .agg(
            F.sum(col("new") - unchanged_count).alias("added"),
            F.sum(col("old") - unchanged_count).alias("removed"),
            F.sum(unchanged_count).alias("unchanged"),
        )
    )


def compute_delivery_timeliness(
    deliveries: DataFrame,
    updates: DataFrame,
    run_time: str = DAILY_RUN_TIME,
    late_threshold_days: int = 3,
) -> DataFrame:
    """Check whether each delivery landed before the daily run and measure its reporting lag."""
    update_counts = updates.groupBy("delivery_id", "report_date").agg(
        count_distinct("update_id").alias("reports")
    )
    landed_at = col("landed_at")
    lag_days = datediff(landed_at.cast("date"), "report_date")
    is_on_time = col("http_status").eqNullSafe(ACCEPTED_STATUS) & (
        clock_text(landed_at) < run_time
    )
    return (
        deliveries.join(update_counts, "delivery_id", "left")
        .groupBy("delivery_id", "landed_at", "http_status")
        .agg(
            day_text(landed_at).alias("landed_day"),
            clock_text(landed_at).alias("landed_time"),
            is_on_time.alias("in_time"),
            total("reports").alias("updates"),
            total(when(lag_days > late_threshold_days, col("reports"))).alias(
                "late_updates"
            ),
            F.max(lag_days).alias("max_lag_days"),
        )
        .drop("landed_at", "http_status")
    )


def compute_revision_impact(updates: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare daily donation totals between the first and latest version of each report."""
    reports = (
        filter_accepted_rows(updates, deliveries, "report_date", "hospital")
        .groupBy("report_date", "hospital")
        .agg(
            min_by(or_zero("daily"), "update_id").alias("first"),
            max_by(or_zero("daily"), "update_id").alias("final"),
        )
    )
    return reports.groupBy("report_date").agg(
        count("*").alias("reports"),
        count_if(col("first") != col("final")).alias("corrected"),
        F.sum("first").alias("first_total"),
        F.sum("final").alias("final_total"),
        percent(F.sum("final") - F.sum("first"), F.sum("first")).alias("change_pct"),
    )


def _get_successful_delivery_ids(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(col("http_status") == ACCEPTED_STATUS).select(
        "delivery_id"
    )


def delivery_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes each delivery made to the visit log."""
    return delivery_changes(
        *load_all(spark, data_dir, "visits", "visit_deliveries", "deliveries")
    )


def revision_impact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact of later corrections on each day's originally published total."""
    return compute_revision_impact(
        *load_all(spark, data_dir, "facility_updates", "deliveries")
    )


def delivery_timeliness_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery arrival times and reporting lag, to help schedule the daily run."""
    return compute_delivery_timeliness(
        *load_all(spark, data_dir, "deliveries", "facility_updates")
    )
