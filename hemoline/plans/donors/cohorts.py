"""Yearly donor analyses: cohort retention, lifecycle stages and age distribution.

Each analysis shuffles the visit log once, by donor. Later stages process only a few rows per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    lag,
    lit,
    map_from_entries,
    posexplode,
    struct,
    when,
    year,
)

from hemoline.functions.numbers import or_zero, percent, total
from hemoline.operators.series import explode_with_neighbours, fill_gaps
from hemoline.operators.summaries import drop_null_keys
from hemoline.plans.donors.visit_log import filter_donor_visits, count_year_patterns
from hemoline.rules import AGE_BANDS
from hemoline.sources.tables import load


def cohort_retention(visits: DataFrame) -> DataFrame:
    """Compute yearly retention for donor cohorts defined by year of first visit."""
    cohort_year = get("years", 0).alias("cohort_year")
    active_counts = (
        count_year_patterns(visits)
        .select(cohort_year, explode("years").alias("year"), "donors")
        .groupBy("cohort_year", "year")
        .agg(F.sum("donors").alias("active_donors"))
    )
    last_year = F.max("year").over(Window.partitionBy())
    cohort_size = F.max("active_donors").over(Window.partitionBy("cohort_year"))
    return fill_gaps(
        active_counts, "year", ["cohort_year"], fill=0, last=last_year
    ).select(
        "cohort_year",
        (col("year") - col("cohort_year")).alias("years_since"),
        cohort_size.alias("cohort_size"),
        "active_donors",
        percent("active_donors", cohort_size).alias("pct"),
    )


def donor_lifecycle(visits: DataFrame) -> DataFrame:
    """Count each year's active donors (new, retained and reactivated) and lapsed donors."""
    gap_years = col("visit_year") - col("previous")
    stages = {
        "joined": gap_years.isNull(),
        "retained": gap_years == 1,
        "won_back": gap_years > 1,
    }
    yearly_counts = (
        explode_with_neighbours(count_year_patterns(visits), "years", "visit_year")
        .groupBy("visit_year")
        .agg(
            F.sum("donors").alias("active_donors"),
            *(
                total(when(cond, col("donors"))).alias(stage)
                for stage, cond in stages.items()
            ),
        )
    )
    prior_year_active = lag("active_donors", default=0).over(
        Window.orderBy("visit_year")
    )
    all_years = fill_gaps(yearly_counts, "visit_year", fill=0)
    return all_years.withColumn("lapsed", prior_year_active - col("retained"))


def compute_visit_age_trend(visits: DataFrame) -> DataFrame:
    """Count visits and distinct donors per year and age band, including empty bands."""
    banded = filter_donor_visits(visits).select(
        "donor_id",
        year("visit_date").alias("visit_year"),
        AGE_BANDS.position(col("donor_age")).alias("band"),
    )
    counts = (
        drop_null_keys(banded, "band")
        .groupBy("visit_year", "band")
        .agg(count("*").alias("visits"), count_distinct("donor_id").alias("donors"))
    )
    by_band = map_from_entries(collect_list(struct("band", struct("visits", "donors"))))
    yearly = counts.groupBy("visit_year").agg(
        by_band.alias("bands"), F.sum("visits").alias("whole")
    )
    all_bands = posexplode(lit(list(AGE_BANDS.labels))).alias("band", "age_band")
    band_counts = col("bands")[col("band")]
    return yearly.select("*", all_bands).select(
        "visit_year",
        "age_band",
        or_zero(band_counts["visits"]).alias("visits"),
        or_zero(band_counts["donors"]).alias("donors"),
        percent(or_zero(band_counts["visits"]), "whole").alias("pct"),
    )


def cohort_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each year's first-time donors who returned in each later year."""
    return cohort_retention(load(spark, data_dir, "visits"))


def donor_lifecycle_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly donor acquisition, retention, reactivation and churn."""
    return donor_lifecycle(load(spark, data_dir, "visits"))


def visit_age_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the yearly age distribution to show whether the donor base is ageing."""
    return compute_visit_age_trend(load(spark, data_dir, "visits"))
