"""Previews and profiles of the raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, year

from hemoline.functions.records import make_struct
from hemoline.operators.ordering import ascending, head, tail, with_row_numbers
from hemoline.operators.summaries import (
    column_profile,
    distribution,
    compute_measure_stats,
    quantile,
    drop_null_keys,
)
from hemoline.plans.donors.visit_log import with_age
from hemoline.rules import ALL_COUNTS, CORE_COUNTS
from hemoline.sources.store import PARTITION_COLUMN, publish
from hemoline.sources.tables import load


def sorted_visit_log(visits: DataFrame, stretch: str | None = None) -> DataFrame:
    """Add a global row number (``row_pos``) ordered by donor and date, and the age at each visit.

    See ``with_row_numbers`` for ``stretch``.
    """
    sort_order = ascending("donor_id", "visit_date", "birth_date")
    return with_age(with_row_numbers(visits, sort_order, "row_pos", stretch=stretch))


def compute_age_quantiles(
    visits: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute yearly percentiles of unfiltered donor age to reveal drift and outliers.

    Age has low cardinality, so exact value counts are as cheap as a quantile sketch.
    """
    ages = drop_null_keys(with_age(visits), "donor_age").withColumn(
        "visit_year", year("visit_date")
    )
    quantiles = array(
        *(make_struct(percentile=p, age=quantile("donor_age", p)) for p in percentiles)
    )
    return (
        distribution(ages, "visit_year", "donor_age")
        .groupBy("visit_year")
        .agg(F.sum("rows").alias("visits"), quantiles.alias("marks"))
        .select("visit_year", "visits", inline("marks"))
        .select("visit_year", "percentile", "visits", "age")
    )


def first_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest rows of the visit log."""
    return head(
        load(spark, data_dir, "visits"), ["visit_date", "donor_id", "birth_date"], 5
    )


def last_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest rows of the facility counts, ignoring null dates."""
    columns = ["report_date", "hospital", *CORE_COUNTS]
    dated_counts = drop_null_keys(
        load(spark, data_dir, "facility_daily"), "report_date"
    )
    return tail(dated_counts.select(*columns), columns, 5)


def profile_visit_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and range of each visit log column."""
    return column_profile(load(spark, data_dir, "visits"))


def facility_measure_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, min, max and sum of each facility measure."""
    return compute_measure_stats(load(spark, data_dir, "facility_daily"), ALL_COUNTS)


def sorted_visit_log_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the visit log sorted by donor and date, with file paths in the same order."""
    numbered_visits = sorted_visit_log(
        load(spark, data_dir, "visits"), stretch=PARTITION_COLUMN
    )
    return publish(
        numbered_visits.sortWithinPartitions(PARTITION_COLUMN, "row_pos"),
        output_dir,
        "sorted_visit_log",
    )


def approx_age_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly donor age percentiles from the raw visit log."""
    return compute_age_quantiles(load(spark, data_dir, "visits"))
