"""Job that repairs the visit log so data entry errors do not inflate donor or visit counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from hemoline.functions.bands import first_match
from hemoline.functions.dates import age_at
from hemoline.functions.records import make_struct
from hemoline.functions.text import needs_id_normalisation, normalise_id
from hemoline.rules import MAX_DONOR_AGE, MIN_DONOR_AGE, WALK_IN_ID
from hemoline.runtime.workspace import materialize
from hemoline.sources.store import publish_all
from hemoline.sources.tables import load


def repair_visit_log(visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the repaired visit log and the unmodified rejected rows with their ``reason``.

    Donors are identified by normalised ID and assigned their most frequent birth year that gives
    a plausible age, breaking ties by earliest year. The log is deduplicated to one row per donor
    and day: ``source_rows`` counts the merged rows and ``repaired_rows`` those that were corrected.

    Rows with a missing or walk-in ID are rejected before the join, so the walk-in ID cannot
    cause skew.
    """
    raw_id = col("donor_id")
    normalised_id = when(
        needs_id_normalisation(raw_id), normalise_id(raw_id)
    ).otherwise(raw_id)
    rejection_reason = first_match(
        [
            (isnull("visit_date"), "no visit date"),
            (coalesce("form", lit("")) == "", "no donor id"),
            (col("form") == WALK_IN_ID, "walk-in id"),
        ]
    )
    key_checked_df = visits.withColumn("form", normalised_id).withColumn(
        "reason", rejection_reason
    )
    valid_key_df = key_checked_df.filter(isnull("reason"))
    birth_years = (
        valid_key_df.filter(
            age_at("visit_date", "birth_date").between(MIN_DONOR_AGE, MAX_DONOR_AGE)
        )
        .groupBy("form", "birth_date")
        .count()
        .groupBy("form")
        .agg(
            F.min(make_struct(doubt=-col("count"), year=col("birth_date")))[
                "year"
            ].alias("year")
        )
    )
    age = age_at("visit_date", "year")
    age_rejection_rules = [
        (isnull("year"), "no plausible birth year"),
        (~age.between(MIN_DONOR_AGE, MAX_DONOR_AGE), "implausible age"),
    ]
    joined_df = valid_key_df.join(materialize(birth_years), "form", "left")
    age_checked_df = materialize(
        joined_df.withColumn("reason", first_match(age_rejection_rules))
    )

    is_repaired = (raw_id != col("form")) | ~col("birth_date").eqNullSafe(col("year"))
    repaired_df = (
        age_checked_df.filter(isnull("reason"))
        .groupBy("form", "visit_date", "year", age.alias("donor_age"))
        .agg(
            count("*").alias("source_rows"),
            count_if(is_repaired).alias("repaired_rows"),
        )
        .withColumnsRenamed({"form": "donor_id", "year": "birth_date"})
    )
    rejected_df = key_checked_df.unionByName(age_checked_df.drop("year")).filter(
        isnotnull("reason")
    )
    return repaired_df, rejected_df.drop("form")


def repair_visit_log_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the visit log with IDs normalised, birth years corrected and duplicates merged."""
    repaired_df, rejected_df = repair_visit_log(load(spark, data_dir, "visits"))
    tables = {"repaired_visits": repaired_df, "unrepaired_visits": rejected_df}
    return publish_all(tables, output_dir)["repaired_visits"]
