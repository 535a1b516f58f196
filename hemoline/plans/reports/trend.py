"""The trend report: average daily donations per month, by blood type and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hemoline.operators.series import monthly_means, trailing_months_start
from hemoline.operators.summaries import sum_by_key
from hemoline.rules import TREND_MONTHS
from hemoline.sources.tables import load

TREND_MEASURES = ("blood_a", "blood_b", "blood_ab", "blood_o", "daily")


def daily_totals(counts: DataFrame) -> DataFrame:
    """Sum each measure by date across all hospitals, including those missing from the lookup."""
    return sum_by_key(counts, ["report_date"], TREND_MEASURES)


def monthly_trend(counts: DataFrame, months: int = TREND_MONTHS) -> DataFrame:
    """Return the mean daily totals for each of the last ``months`` calendar months.

    Days without reports are excluded from the mean. Months without reports have null values.
    """
    start_date = trailing_months_start(counts, "report_date", months)
    recent_counts = counts.filter(col("report_date") >= start_date)
    return monthly_means(daily_totals(recent_counts), "report_date", since=start_date)


def monthly_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend report: average daily donations in each of the last 15 months."""
    return monthly_trend(load(spark, data_dir, "facility_daily"))
