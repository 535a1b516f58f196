"""Approximate distinct donor counts using fixed-size sketches, avoiding a shuffle by donor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
    year,
)

from hemoline.functions.records import explode_records, make_struct
from hemoline.operators.series import latest_value
from hemoline.plans.donors.visit_log import filter_donor_visits
from hemoline.runtime.sizing import task_salt
from hemoline.runtime.workspace import materialize
from hemoline.sources.store import publish
from hemoline.sources.tables import load


def monthly_donor_sketches(visits: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the ``visits`` count and a HyperLogLog ``sketch`` of donors for each ``month``.

    The default precision uses up to 16 KB per month and has a standard error of 0.8%.
    """
    by_month = filter_donor_visits(visits).groupBy(
        trunc("visit_date", "month").alias("month")
    )
    # Sketches ignore empty strings, so hash the IDs to count an empty ID like any other.
    sketch = hll_sketch_agg(xxhash64("donor_id"), precision)
    return by_month.agg(count("*").alias("visits"), sketch.alias("sketch"))


def estimate_distinct_donors(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct donors per month, per year and overall from monthly sketches alone."""
    grains = {
        "month": date_format("month", "yyyy-MM"),
        "year": date_format("month", "yyyy"),
        "all": "all",
    }
    periods = explode_records(
        make_struct(grain=grain, period=period) for grain, period in grains.items()
    )
    merged = (
        sketches.select(periods, "visits", "sketch")
        .groupBy("grain", "period")
        .agg(F.sum("visits").alias("visits"), hll_union_agg("sketch").alias("sketch"))
    )
    # Union each sketch with itself, since an unmerged sketch's estimate depends on row order.
    donors = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return merged.select("grain", "period", "visits", donors.alias("donors"))


def estimate_year_overlap(visits: DataFrame, precision: int = 16) -> DataFrame:
    """Estimate the donor overlap between each pair of years, using one theta sketch per year.

    The default precision has a standard error of at most 0.4% of the donors in either year. These
    sketches are large, so the per-task sketches are merged in a salted two-stage aggregation.
    """
    sketches = materialize(
        filter_donor_visits(visits)
        .withColumns({"year": year("visit_date"), "group": task_salt()})
        .groupBy("year", "group")
        .agg(theta_sketch_agg(xxhash64("donor_id"), precision).alias("sketch"))
        .groupBy("year")
        .agg(theta_union_agg("sketch", precision).alias("sketch"))
    )
    later_years = array_remove(sequence("year", "last_year"), col("year"))
    earlier = sketches.withColumn("last_year", latest_value(sketches, "year")).select(
        col("year").alias("earlier_year"),
        explode(later_years).alias("later_year"),
        theta_sketch_estimate("sketch").alias("earlier_donors"),
        "sketch",
    )
    later = sketches.select(
        col("year").alias("later_year"), col("sketch").alias("later_sketch")
    )
    overlap = theta_sketch_estimate(theta_intersection("sketch", "later_sketch"))
    return earlier.join(later, "later_year").select(
        "earlier_year",
        "later_year",
        "earlier_donors",
        least(overlap, "earlier_donors").alias("shared_donors"),
    )


def approx_distinct_donors_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per month, and estimate distinct donors per month, year and overall."""
    sketches = monthly_donor_sketches(load(spark, data_dir, "visits"))
    return estimate_distinct_donors(
        publish(sketches, output_dir, "monthly_donor_sketches")
    )


def approx_year_overlap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many donors each pair of years has in common."""
    return estimate_year_overlap(load(spark, data_dir, "visits"))
