"""Metrics for planning blood drives and donor invitations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
    median,
    trunc,
    year,
)

from hemoline.functions.numbers import percent, column_totals
from hemoline.operators.summaries import count_by_key, listed, drop_null_keys
from hemoline.plans.donors.visit_log import (
    donor_histories,
    filter_donor_visits,
    get_latest_visit_date,
)
from hemoline.rules import FREQUENCY_BANDS, MIN_DONATION_INTERVAL_DAYS
from hemoline.sources.tables import load


def compute_drive_day_retention(
    visits: DataFrame, spike_factor: float = 2, followup_days: int = 365
) -> DataFrame:
    """Compare yearly return rates of donors recruited on drive days and on other days.

    A drive day has over ``spike_factor`` times its month's median daily visits. Only dates at least
    ``followup_days`` days old are included, so every new donor has the same follow-up period.
    """
    first_visit = get("days", 0)
    second_visit = get("days", 1)
    new_donor_counts = (
        donor_histories(visits)
        .groupBy(first_visit.alias("visit_date"))
        .agg(
            count("*").alias("recruited"),
            count_if(datediff(second_visit, first_visit) <= followup_days).alias(
                "returned"
            ),
        )
    )
    median_visits = median("visits").over(
        Window.partitionBy(trunc("visit_date", "month"))
    )
    return (
        count_by_key(filter_donor_visits(visits), "visit_date", "visits")
        .withColumn("drive", col("visits") > spike_factor * median_visits)
        .filter(datediff(get_latest_visit_date(visits), "visit_date") >= followup_days)
        .join(new_donor_counts, "visit_date", "left")
        .groupBy(year("visit_date").alias("visit_year"), "drive")
        .agg(
            count("*").alias("dates"),
            *column_totals(["visits", "recruited", "returned"]),
        )
        .withColumn("returned_pct", percent("returned", "recruited"))
    )


def donors_coming_due(
    visits: DataFrame, rest_days: int = MIN_DONATION_INTERVAL_DAYS
) -> DataFrame:
    """Count the donors who become eligible again in each upcoming week, by frequency band.

    Weeks are seven-day periods following the latest visit date. Each has a row for every band.
    """
    by_donor = filter_donor_visits(visits).groupBy("donor_id")
    donors = by_donor.agg(
        date_add(F.max("visit_date"), rest_days).alias("due"),
        FREQUENCY_BANDS.label(count("*")).alias("frequency_band"),
    )
    week = (
        floor((datediff("due", get_latest_visit_date(visits)) - 1) / 7)
        .cast("int")
        .alias("week")
    )
    deferred_donors = donors.select(week, "frequency_band", "due").filter(
        col("week") >= 0
    )
    week_band_grid = listed(visits, "week", range(math.ceil(rest_days / 7))).withColumn(
        "frequency_band", explode(lit(list(FREQUENCY_BANDS.labels)))
    )
    week_start = date_add(get_latest_visit_date(visits), 1 + 7 * col("week")).alias(
        "week_start"
    )
    weekly_counts = (
        deferred_donors.unionByName(week_band_grid, allowMissingColumns=True)
        .groupBy("week", "frequency_band")
        .agg(count("due").alias("donors"))
    )
    return drop_null_keys(
        weekly_counts.select(week_start, "frequency_band", "donors"), "week_start"
    )


def drive_day_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one-year return rates of donors recruited on drive days and on other days."""
    return compute_drive_day_retention(load(spark, data_dir, "visits"))


def donors_coming_due_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the donors who can be invited again in each of the next eight weeks."""
    return donors_coming_due(load(spark, data_dir, "visits"))
