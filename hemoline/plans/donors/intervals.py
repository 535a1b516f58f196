"""Visit interval and time-to-return analyses built on ``donor_histories``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    get,
    least,
    lit,
    product,
    year,
)

from hemoline.functions.bands import first_match
from hemoline.operators.series import explode_with_neighbours, cumulative_window
from hemoline.operators.summaries import distribution, quantile, drop_null_keys
from hemoline.plans.donors.visit_log import load_histories


def donor_regularity(histories: DataFrame, regular_within: int = 730) -> DataFrame:
    """Number each donor's visit days and label them new, regular or irregular.

    A return within ``regular_within`` days of the previous visit is regular.
    """
    gap = datediff("visit_date", "previous")
    donor_type = first_match(
        [(gap.isNull(), "new"), (gap <= regular_within, "regular")], "irregular"
    )
    return explode_with_neighbours(histories, "days", "visit_date").select(
        "donor_id",
        "visit_date",
        (col("step") + 1).alias("visit_no"),
        gap.alias("gap_days"),
        donor_type.alias("donor_type"),
    )


def visit_intervals(histories: DataFrame, pooled_from: int = 10) -> DataFrame:
    """Compute the mean, median and 90th percentile of days between visits, by return number.

    Returns numbered ``pooled_from`` or higher are pooled into one group. Quantiles are exact.
    """
    return_no = least(col("visit_no") - 1, lit(pooled_from))
    gaps = drop_null_keys(donor_regularity(histories), "gap_days").withColumn(
        "return_no", return_no
    )
    return (
        distribution(gaps, "return_no", "gap_days")
        .groupBy("return_no")
        .agg(
            F.sum("rows").alias("gaps"),
            (F.sum(col("gap_days") * col("rows")) / F.sum("rows")).alias("mean_days"),
            quantile("gap_days", 50).alias("median_days"),
            quantile("gap_days", 90).alias("p90_days"),
        )
    )


def return_survival(histories: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of time to second visit for each yearly cohort.

    One-time donors are right-censored at the end of the log rather than treated as churned.
    """
    first_visit = get("days", 0)
    second_visit = get("days", 1)
    duration = datediff(coalesce(second_visit, "today"), first_visit)
    durations = histories.select(
        year(first_visit).alias("cohort_year"),
        duration.alias("duration_days"),
        second_visit.alias("second"),
    )
    event_table = durations.groupBy("cohort_year", "duration_days").agg(
        count("*").alias("ending"), count("second").alias("returned")
    )
    at_risk = F.sum("ending").over(
        cumulative_window(desc("duration_days"), "cohort_year")
    )
    conditional_survival = 1 - col("returned") / col("at_risk")
    survival = product(conditional_survival).over(
        cumulative_window("duration_days", "cohort_year")
    )
    return (
        event_table.select(
            "cohort_year", "duration_days", at_risk.alias("at_risk"), "returned"
        )
        .filter(col("returned") > 0)
        .withColumn("not_returned_share", survival)
    )


def donor_regularity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each visit day as new, regular or irregular based on the donor's history."""
    return donor_regularity(load_histories(spark, data_dir))


def visit_intervals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the interval between visits changes with each return."""
    return visit_intervals(load_histories(spark, data_dir))


def return_survival_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long each year's first-time donors take to return."""
    return return_survival(load_histories(spark, data_dir))
