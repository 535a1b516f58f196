"""The building blocks of the donor reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hemoline.operators.joins import join_counted
from hemoline.operators.ordering import ascending, with_row_numbers
from hemoline.operators.series import (
    filter_latest_date,
    monthly_means,
    trailing_months_start,
)
from hemoline.operators.summaries import (
    conditional_counts,
    count_by_key,
    crosstab,
    histogram,
)
from hemoline.plans.donors.visit_log import (
    filter_donor_visits,
    filter_eligible_visits,
    compute_visit_frequency,
    with_age,
)
from hemoline.plans.reports.latest_day import FREQUENCY_COLUMNS
from hemoline.rules import AGE_BANDS, FREQUENCY_BANDS, MIN_DONOR_AGE, TREND_MONTHS
from hemoline.runtime.workspace import materialize
from hemoline.sources.tables import load


def build_donor_base_crosstab(visits: DataFrame) -> DataFrame:
    """Count donors by the ``age_band`` of their maximum age at a visit and by frequency band."""
    by_donor = filter_donor_visits(visits).groupBy("donor_id")
    donors = by_donor.agg(
        F.max("donor_age").alias("age"),
        count("*").alias("visits"),
        lit(1).alias("donors"),
    )
    band_counts = crosstab(
        donors, ("age", AGE_BANDS), ("visits", FREQUENCY_BANDS), "donors"
    )
    return band_counts.withColumnRenamed("band", "age_band")


def age_at_event_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the donor's age at each visit to the unfiltered visit log."""
    return with_age(load(spark, data_dir, "visits"))


def count_by_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per donor ID in the unfiltered visit log."""
    return count_by_key(load(spark, data_dir, "visits"), "donor_id", "visits")


def filter_threshold_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits below the minimum donor age, which the eligibility rule does not exclude."""
    return filter_eligible_visits(
        load(spark, data_dir, "visits"), max_age=MIN_DONOR_AGE - 1
    )


def latest_slice_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible visits on the latest date."""
    return filter_latest_date(
        filter_eligible_visits(load(spark, data_dir, "visits")), "visit_date"
    )


def trailing_months_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean eligible visits per day for each of the last 15 months."""
    eligible = filter_eligible_visits(load(spark, data_dir, "visits"))
    start = trailing_months_start(eligible, "visit_date", TREND_MONTHS)
    daily_counts = count_by_key(
        eligible.filter(col("visit_date") >= start), "visit_date", "visits"
    )
    return monthly_means(daily_counts, "visit_date", since=start)


def join_entity_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each eligible visit to its donor's lifetime donation count."""
    visits = load(spark, data_dir, "visits")
    lifetime_counts = materialize(compute_visit_frequency(visits))
    return join_counted(
        filter_eligible_visits(visits),
        lifetime_counts,
        "donor_id",
        "donation_count",
        "left",
    )


def band_left_closed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each donor to a frequency band."""
    band = FREQUENCY_BANDS.label(col("donation_count"))
    return compute_visit_frequency(load(spark, data_dir, "visits")).withColumn(
        "frequency_band", band
    )


def band_right_closed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each eligible visit to an age band."""
    band = AGE_BANDS.label(col("donor_age"))
    return filter_eligible_visits(load(spark, data_dir, "visits")).withColumn(
        "age_band", band
    )


def conditional_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the donors in each frequency band, returning one row."""
    bands = FREQUENCY_BANDS.relabel(*FREQUENCY_COLUMNS.values())
    frequency = compute_visit_frequency(load(spark, data_dir, "visits"))
    return conditional_counts(frequency, bands.conditions(col("donation_count")))


def dense_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count donors by age band and frequency band in long format, including zero counts."""
    band_counts = build_donor_base_crosstab(load(spark, data_dir, "visits"))
    return band_counts.unpivot("age_band", None, "frequency_band", "donors")


def pivot_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count donors by age band, with one column per frequency band."""
    band_counts = build_donor_base_crosstab(load(spark, data_dir, "visits"))
    return band_counts.withColumnsRenamed(FREQUENCY_COLUMNS)


def histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the unfiltered ages to reveal data entry errors."""
    ages = with_age(load(spark, data_dir, "visits"))
    return histogram(ages, "donor_age", 21).withColumnRenamed("rows", "visits")


def assign_ordinals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number donors from 0 in order of first visit date."""
    by_donor = filter_donor_visits(load(spark, data_dir, "visits")).groupBy("donor_id")
    donors = by_donor.agg(F.min("visit_date").alias("first_visit"))
    return with_row_numbers(donors, ascending("first_visit", "donor_id"), "donor_no")
