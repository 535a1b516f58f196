"""A deduplicated feed of visit days from overlapping deliveries, and alerts derived from it.

Each batch is deduplicated against the matching partitions of the feed table itself. This avoids
unbounded streaming state, and duplicates are dropped before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, datediff, lag, lit

from hemoline.plans.quality.deliveries import filter_accepted_rows
from hemoline.rules import MIN_DONATION_INTERVAL_DAYS
from hemoline.runtime.workspace import create_temp_folder
from hemoline.sources.incremental import DEFAULT_PERIOD, DatePartitionedTable, Period
from hemoline.sources.tables import load
from hemoline.streaming.runner import (
    DeliveryLog,
    process_available_deliveries,
    read_table_stream,
)

_VISIT_DAY_KEY = ["donor_id", "visit_date"]
_FEED_SCHEMA = "donor_id string, visit_date date"
_ALERT_SCHEMA = f"{_FEED_SCHEMA}, previous_date date, gap_days int"


def append_distinct_visits(
    visit_stream: DataFrame,
    load_delivery_log: DeliveryLog,
    output_dir: str,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Append visits from accepted deliveries to the feed, deduplicated by donor and date."""
    path = f"{output_dir}/distinct_visits"
    feed = DatePartitionedTable(
        visit_stream.sparkSession, path, "visit_date", period, _FEED_SCHEMA
    )

    def process_batch(batch_df: DataFrame, delivery_log: DataFrame) -> None:
        _append_unseen(feed, batch_df, delivery_log)

    process_available_deliveries(
        visit_stream, load_delivery_log, output_dir, "distinct_visits", process_batch
    )
    return feed.read()


def alert_short_intervals(
    visit_stream: DataFrame,
    load_delivery_log: DeliveryLog,
    output_dir: str,
    min_gap_days: int = MIN_DONATION_INTERVAL_DAYS,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Maintain a table of visits less than ``min_gap_days`` after the donor's previous visit.

    A new visit only affects alerts up to ``min_gap_days`` later, so each batch recomputes those
    partitions from the feed. The feed is append-only, so an alert partition never becomes empty.
    """
    spark = visit_stream.sparkSession
    feed = DatePartitionedTable(
        spark, f"{output_dir}/alert_feed", "visit_date", period, _FEED_SCHEMA
    )
    alerts = DatePartitionedTable(
        spark, f"{output_dir}/alerts", "visit_date", feed.period, _ALERT_SCHEMA
    )

    def process_batch(batch_df: DataFrame, delivery_log: DataFrame) -> None:
        affected_partitions = feed.parts_near(
            _append_unseen(feed, batch_df, delivery_log), after=min_gap_days
        )
        lookback_df = feed.read(
            feed.parts_near(affected_partitions, before=min_gap_days)
        )
        in_affected_partition = alerts.part_of(col("visit_date")).isin(
            affected_partitions
        )
        alerts.replace_parts(
            find_short_intervals(lookback_df, min_gap_days).filter(
                in_affected_partition
            )
        )

    process_available_deliveries(
        visit_stream, load_delivery_log, output_dir, "alerts", process_batch
    )
    return alerts.read()


def find_short_intervals(
    visit_days_df: DataFrame, min_gap_days: int = MIN_DONATION_INTERVAL_DAYS
) -> DataFrame:
    """Filter distinct visit days to those less than ``min_gap_days`` after the donor's prior visit."""
    previous_date = lag("visit_date").over(
        Window.partitionBy("donor_id").orderBy("visit_date")
    )
    gaps_df = visit_days_df.withColumn("previous_date", previous_date).withColumn(
        "gap_days", datediff("visit_date", "previous_date")
    )
    return gaps_df.filter(col("gap_days") < min_gap_days)


def _append_unseen(
    feed: DatePartitionedTable, batch_df: DataFrame, delivery_log: DataFrame
) -> list[str]:
    """Append new accepted visit days to the feed and return the partitions of all accepted rows."""
    incoming_df = filter_accepted_rows(batch_df, delivery_log, *_VISIT_DAY_KEY).select(
        *_VISIT_DAY_KEY
    )
    partitions = feed.parts_of(incoming_df)
    # A single aggregation deduplicates both within the batch and against the stored rows.
    stored_df = feed.read(partitions).withColumn("seen", lit(True))
    flagged_df = incoming_df.withColumn("seen", lit(False)).union(stored_df)
    deduplicated_df = flagged_df.groupBy(*_VISIT_DAY_KEY).agg(
        bool_or("seen").alias("seen")
    )
    feed.append(deduplicated_df.filter(~col("seen")).drop("seen"))
    return partitions


def stream_distinct_visits_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new deliveries into a feed with exactly one row per donor and visit date."""
    return append_distinct_visits(
        read_table_stream(spark, data_dir, "visit_deliveries"),
        lambda: load(spark, data_dir, "deliveries"),
        output_dir or create_temp_folder(spark),
    )


def stream_short_interval_alerts_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new visits and flag donors who returned within eight weeks."""
    return alert_short_intervals(
        read_table_stream(spark, data_dir, "visit_deliveries"),
        lambda: load(spark, data_dir, "deliveries"),
        output_dir or create_temp_folder(spark),
    )
