"""Trend, change point and outlier detection for each hospital's time series.

All build on ``sum_by_hospital_day``, so a hospital's window partition has at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    greatest,
    inline,
    isnull,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    var_pop,
    weekday,
    when,
)

from hemoline.functions.records import pushdown_barrier
from hemoline.functions.sequences import sorted_median
from hemoline.operators.series import cumulative_window
from hemoline.operators.summaries import collect_by_key
from hemoline.plans.facilities.counts import sum_by_hospital_day
from hemoline.sources.tables import load


def compute_facility_trend_slopes(counts: DataFrame, min_dates: int = 28) -> DataFrame:
    """Fit a least squares line to each hospital's daily totals and report the change per year."""
    value = col("day_total")
    day = unix_date("report_date")
    regression_stats = (
        sum_by_hospital_day(counts)
        .groupBy("hospital")
        .agg(
            count("*").cast("int").alias("dates"),
            covar_pop(value, day).alias("covariance"),
            var_pop(day).alias("day_variance"),
            when(F.min(value) < F.max(value), var_pop(value)).alias("variance"),
            avg(value).alias("mean"),
            (F.max(day) - avg(day)).alias("reach"),
        )
    )
    fitted_slope = try_divide("covariance", "day_variance")
    slope = when(isnull("variance"), 0.0).otherwise(fitted_slope)
    return regression_stats.filter(col("dates") >= min_dates).select(
        "hospital",
        "dates",
        (slope * 365).alias("yearly_change"),
        (col("mean") + slope * col("reach")).alias("fitted_last"),
        try_divide(slope * col("covariance"), "variance").alias("r_squared"),
    )


def facility_level_shifts(counts: DataFrame, min_segment_size: int = 28) -> DataFrame:
    """Find each hospital's change point, minimizing squared error around the two segment means.

    Running sums give the gain of every candidate split in one pass. Ties go to the earliest date.
    """
    running_window = cumulative_window("report_date", "hospital")
    hospital_window = Window.partitionBy("hospital")
    splits = sum_by_hospital_day(counts).select(
        "hospital",
        col("report_date").alias("shift_date"),
        (count("*").over(running_window) - 1).alias("days_before"),
        (F.sum("day_total").over(running_window) - col("day_total"))
        .cast("double")
        .alias("sum_before"),
        count("*").over(hospital_window).alias("days"),
        F.sum("day_total").over(hospital_window).cast("double").alias("whole"),
    )
    days_before = col("days_before")
    sum_before = col("sum_before")
    days_after = col("days") - days_before
    sum_after = col("whole") - sum_before
    # Keep terms integer-valued until the final division, so equally good splits compare as equal.
    contrast = sum_before * days_after - sum_after * days_before
    gain = contrast * contrast / (days_before * days_after)
    return (
        splits.filter(
            (days_before >= min_segment_size) & (days_after >= min_segment_size)
        )
        .withColumn(
            "place",
            row_number().over(hospital_window.orderBy(gain.desc(), "shift_date")),
        )
        .filter(col("place") == 1)
        .select(
            "hospital",
            "shift_date",
            (sum_before / days_before).alias("mean_before"),
            (sum_after / days_after).alias("mean_after"),
        )
    )


def facility_outlier_days(
    counts: DataFrame, threshold: float = 6, min_dates: int = 8
) -> DataFrame:
    """Find days more than ``threshold`` MADs from the hospital's median total for that weekday.

    The median and the median absolute deviation (MAD) are used because both are robust to the
    outliers themselves.
    """
    by_weekday = collect_by_key(
        sum_by_hospital_day(counts),
        ["hospital", weekday("report_date")],
        collect_list(struct("report_date", "day_total")).alias("days"),
    ).filter(size("days") >= min_dates)
    abs_deviations = transform("values", lambda value: F.abs(value - col("usual")))
    score = (col("day_total") - col("usual")) / greatest("spread", lit(1.0))
    return (
        by_weekday.select("*", pushdown_barrier(values=sort_array("days.day_total")))
        .withColumn("usual", sorted_median(col("values")))
        .select("*", pushdown_barrier(distances=sort_array(abs_deviations)))
        .withColumn("spread", sorted_median(col("distances")))
        .select("hospital", inline("days"), "usual", "spread")
        .withColumn("score", score)
        .filter(F.abs("score") > threshold)
    )


def facility_trend_slopes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hospital's linear growth or decline in donations."""
    return compute_facility_trend_slopes(load(spark, data_dir, "facility_daily"))


def facility_level_shifts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of the strongest level shift in each hospital's donations."""
    return facility_level_shifts(load(spark, data_dir, "facility_daily"))


def facility_outlier_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hospital's outlier days, which may indicate data entry errors or blood drives."""
    return facility_outlier_days(load(spark, data_dir, "facility_daily"))
