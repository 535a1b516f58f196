"""The cleaned visit log and the per-donor base tables shared by all donor analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, year

from hemoline.functions.dates import age_at
from hemoline.functions.sequences import collect_sorted_periods
from hemoline.operators.series import latest_value
from hemoline.operators.summaries import count_by_key, drop_null_keys
from hemoline.rules import MAX_DONOR_AGE
from hemoline.sources.tables import load


def with_age(visits: DataFrame) -> DataFrame:
    """Add ``donor_age``. ``birth_date`` holds only a year, so the age ignores month and day."""
    return visits.withColumn("donor_age", age_at("visit_date", "birth_date"))


def filter_eligible_visits(
    visits: DataFrame, max_age: int = MAX_DONOR_AGE
) -> DataFrame:
    """Keep visits with a known age of at most ``max_age``; higher ages are mostly entry errors."""
    return with_age(visits).filter(col("donor_age") <= max_age)


def filter_donor_visits(visits: DataFrame, max_age: int = MAX_DONOR_AGE) -> DataFrame:
    """Keep eligible visits with a non-null ``donor_id``."""
    return drop_null_keys(filter_eligible_visits(visits, max_age), "donor_id")


def compute_visit_frequency(
    visits: DataFrame, max_age: int = MAX_DONOR_AGE
) -> DataFrame:
    """Compute each donor's lifetime ``donation_count``, including duplicate rows."""
    return count_by_key(
        filter_eligible_visits(visits, max_age), "donor_id", "donation_count"
    )


def donor_histories(visits: DataFrame) -> DataFrame:
    """Aggregate visits to one row per donor, so most analyses and models need no further shuffle.

    Each row has the sorted distinct visit ``days``, the number of ``visits``, the most recently
    recorded ``birth_year`` and the result of ``get_latest_visit_date`` as ``today``. Spark prunes
    unused columns.
    """
    by_donor = filter_donor_visits(visits).groupBy("donor_id")
    return by_donor.agg(
        collect_sorted_periods("visit_date").alias("days"),
        count("*").alias("visits"),
        F.max(struct("visit_date", "birth_date"))["birth_date"].alias("birth_year"),
    ).withColumn("today", get_latest_visit_date(visits))


def count_year_patterns(visits: DataFrame) -> DataFrame:
    """Count ``donors`` for each distinct sorted set of active ``years``."""
    years = collect_sorted_periods(year("visit_date")).alias("years")
    by_donor = filter_donor_visits(visits).groupBy("donor_id").agg(years)
    return by_donor.groupBy("years").agg(count("*").alias("donors"))


def get_latest_visit_date(visits: DataFrame) -> Column:
    """Return the latest donor visit date, used as the as-of date to keep reruns deterministic."""
    return latest_value(filter_donor_visits(visits), "visit_date")


def load_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the visit log from ``data_dir`` and build its ``donor_histories``."""
    return donor_histories(load(spark, data_dir, "visits"))


def eligible_visits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit log with the donor's age at each visit, excluding ages over 65."""
    return filter_eligible_visits(load(spark, data_dir, "visits"))


def visit_frequency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count eligible visits per donor."""
    return compute_visit_frequency(load(spark, data_dir, "visits"))
