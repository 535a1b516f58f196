"""Tables with one row per donor for outreach staff, all built on ``donor_histories``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    datediff,
    desc,
    element_at,
    size,
    transform,
    year,
)

from hemoline.functions.dates import age_at
from hemoline.functions.sequences import longest_gap, longest_run, count_spaced_days
from hemoline.operators.ordering import with_row_numbers
from hemoline.plans.donors.visit_log import load_histories
from hemoline.rules import MAX_DONOR_AGE, MIN_DONOR_AGE, MIN_DONATION_INTERVAL_DAYS
from hemoline.runtime.workspace import materialize
from hemoline.sources.store import publish


def donor_summary(histories: DataFrame) -> DataFrame:
    """Compute each donor's frequency, recency, longest gap and longest streak of active years."""
    days = col("days")
    years = array_distinct(transform(days, year))
    return histories.select(
        "donor_id",
        "visits",
        size(days).alias("visit_days"),
        element_at(days, 1).alias("first_visit"),
        element_at(days, -1).alias("last_visit"),
        datediff("today", element_at(days, -1)).alias("recency_days"),
        longest_gap(days).alias("longest_gap"),
        longest_run(years).alias("longest_streak"),
    )


def spaced_visit_counts(
    histories: DataFrame, rest_days: int = MIN_DONATION_INTERVAL_DAYS
) -> DataFrame:
    """Count each donor's visit days, skipping any within ``rest_days`` of the last counted day."""
    with_counts = histories.withColumn(
        "counted", count_spaced_days(col("days"), rest_days)
    )
    return with_counts.select(
        "donor_id",
        size("days").alias("visit_days"),
        col("counted.taken").alias("counted_days"),
        col("counted.last").alias("last_counted"),
    )


def donor_recall_list(histories: DataFrame, min_days_away: int = 365) -> DataFrame:
    """Rank lapsed repeat donors who are within the eligible age range.

    Donors with the most visit days rank first, with ties broken by most recent visit.
    """
    last_visit = element_at("days", -1)
    lapsed = histories.select(
        "donor_id",
        size("days").alias("visit_days"),
        last_visit.alias("last_visit"),
        datediff("today", last_visit).alias("days_away"),
        age_at("today", "birth_year").alias("age_now"),
    ).filter(
        (col("visit_days") >= 2)
        & (col("days_away") >= min_days_away)
        & col("age_now").between(MIN_DONOR_AGE, MAX_DONOR_AGE)
    )
    sort_keys = [desc("visit_days"), asc("days_away"), asc("donor_id")]
    # Materialize first: a global sort reads its input twice, once to sample partition boundaries.
    ranked = with_row_numbers(materialize(lapsed), sort_keys, "priority", start=1)
    return ranked.select(
        "donor_id", "priority", "visit_days", "last_visit", "days_away", "age_now"
    )


def donor_summary_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one profile row per donor."""
    return publish(
        donor_summary(load_histories(spark, data_dir)), output_dir, "donor_summary"
    )


def spaced_visit_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each donor's donations, requiring at least eight weeks between counted donations."""
    return spaced_visit_counts(load_histories(spark, data_dir))


def donor_recall_list_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ranked list of lapsed repeat donors to call."""
    ranked = donor_recall_list(load_histories(spark, data_dir))
    return publish(ranked, output_dir, "donor_recall_list")
