"""Checks for data entry errors in the visit log."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    row_number,
    trim,
    when,
    year,
)

from hemoline.functions.bands import first_match
from hemoline.functions.numbers import total
from hemoline.functions.records import make_struct
from hemoline.functions.text import needs_id_normalisation, normalise_id
from hemoline.operators.joins import expand_copies, prefilter
from hemoline.operators.summaries import count_by_key, listed, drop_null_keys
from hemoline.plans.donors.visit_log import with_age
from hemoline.rules import MAX_DONOR_AGE, MIN_DONOR_AGE
from hemoline.runtime.sizing import task_salt
from hemoline.runtime.workspace import materialize, create_temp_folder
from hemoline.sources.store import PARTITION_COLUMN, Table
from hemoline.sources.tables import load

CLEAN, REPEAT = "clean", "repeat"
QUARANTINE = "quarantine"

_VISIT_COLUMNS = ("donor_id", "visit_date", "birth_date")


def validate_visits(visits: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each row: its first failed check, 'clean' or 'repeat'.

    One valid row per donor and day is 'clean', and the other valid rows are 'repeat'.

    Exact duplicates are collapsed to a count before validation and expanded afterwards. The window
    therefore sees one row per donor, day and birth year, which avoids skew from duplicates.
    """
    failure_reason = first_match(
        (condition, name) for name, condition in _build_failure_conditions().items()
    )
    deduped = with_age(visits.groupBy(*_VISIT_COLUMNS).count()).withColumn(
        "fault", failure_reason
    )
    donor_day_window = Window.partitionBy("donor_id", "visit_date", "fault").orderBy(
        "birth_date"
    )
    verdict = coalesce(
        "fault", when(row_number().over(donor_day_window) > 1, REPEAT).otherwise(CLEAN)
    )
    duplicates = deduped.select(
        *_VISIT_COLUMNS,
        coalesce("fault", lit(REPEAT)).alias("verdict"),
        (col("count") - 1).alias("copies"),
    )
    # Reference the count in both branches so that Spark can reuse the shuffle.
    originals = deduped.filter(col("count") > 0).select(
        *_VISIT_COLUMNS, verdict.alias("verdict")
    )
    return originals.unionByName(expand_copies(duplicates, "copies"))


def count_verdicts(validated_visits: DataFrame) -> DataFrame:
    """Count rows and distinct donors per verdict, including verdicts with no rows."""
    donor_counts = validated_visits.groupBy("verdict", "donor_id").count()
    all_verdicts = listed(
        validated_visits, "verdict", [*_build_failure_conditions(), CLEAN, REPEAT]
    )
    return (
        donor_counts.unionByName(all_verdicts, allowMissingColumns=True)
        .groupBy("verdict")
        .agg(total("count").alias("row_count"), count("donor_id").alias("donors"))
    )


def resolve_birth_years(visits: DataFrame) -> DataFrame:
    """For donors with conflicting birth years, pick the one that most often gives a valid age."""
    is_valid_age = col("donor_age").between(MIN_DONOR_AGE, MAX_DONOR_AGE)
    candidates = (
        with_age(drop_null_keys(visits, "donor_id", "birth_date"))
        .groupBy("donor_id", "birth_date")
        .agg(count("*").alias("rows"), count_if(is_valid_age).alias("support"))
    )
    sort_key = make_struct(
        doubt=-col("support"), year=col("birth_date"), rows=col("rows")
    )
    donors = candidates.groupBy("donor_id").agg(
        count("*").cast("int").alias("birth_years"),
        F.min(when(col("support") > 0, sort_key)).alias("best"),
        F.sum("rows").alias("rows"),
    )
    return donors.filter(col("birth_years") > 1).select(
        "donor_id",
        "birth_years",
        col("best.year").alias("best_birth_year"),
        (col("rows") - col("best.rows")).alias("rows_to_fix"),
    )


def donor_id_variants(visits: DataFrame) -> DataFrame:
    """Map IDs that differ only in case or padding to their most frequent variant, ``main_id``.

    At most one variant of an ID is already normalised, so only the few non-normalised IDs and
    their normalised forms need to be checked.
    """
    normalised_id = normalise_id(col("donor_id")).alias("form")
    irregular_ids = count_by_key(
        visits.filter(needs_id_normalisation(col("donor_id"))), "donor_id", "visits"
    )
    irregular_ids = materialize(
        irregular_ids.select("*", normalised_id).filter(col("form") != "")
    )
    candidate_ids = irregular_ids.select(col("form").alias("donor_id")).distinct()
    visit_counts = count_by_key(
        prefilter(visits, candidate_ids, "donor_id"), "donor_id", "visits"
    )
    variants = irregular_ids.unionByName(
        visit_counts.join(candidate_ids, "donor_id").select("*", normalised_id)
    )
    most_frequent = F.min(make_struct(rarity=-col("visits"), id=col("donor_id")))
    canonical_ids = variants.groupBy("form").agg(
        most_frequent["id"].alias("main_id"), F.max("visits").alias("main_visits")
    )
    return (
        variants.join(canonical_ids, "form")
        .filter(col("donor_id") != col("main_id"))
        .select("donor_id", "main_id", "visits", "main_visits")
    )


def heavy_donor_ids(visits: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find IDs with about ``min_share`` or more of a year's visits. These are rarely one person.

    Uses a single pass with a frequent-items sketch per year, aggregated in two stages. The count
    error is under 5% of ``min_share``, so the threshold is lowered by 5% to avoid false negatives.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = lit(30 * top_k)
    partial_sketch = call_function(
        "approx_top_k_accumulate", "donor_id", max_items_tracked
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    yearly_top_k = (
        drop_null_keys(visits, "donor_id", "visit_date")
        .withColumns({"visit_year": year("visit_date"), "group": task_salt()})
        .groupBy("visit_year", "group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("visit_year")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("year_visits"))
        .withColumn(
            "frequent", call_function("approx_top_k_estimate", "sketch", lit(top_k))
        )
    )
    exploded_items = inline("frequent").alias("donor_id", "visits")
    candidates = yearly_top_k.select("visit_year", exploded_items, "year_visits")
    return candidates.filter(col("visits") / col("year_visits") >= 0.95 * min_share)


def _build_failure_conditions() -> dict[str, Column]:
    age = col("donor_age")
    return {
        "no_donor": isnull("donor_id") | (trim("donor_id") == ""),
        "no_date": isnull("visit_date"),
        "no_birth_year": isnull("birth_date"),
        "over_100": col("birth_date") < year("visit_date") - 100,
        f"over_{MAX_DONOR_AGE}": age > MAX_DONOR_AGE,
        f"under_{MIN_DONOR_AGE}": age < MIN_DONOR_AGE,
    }


def visit_log_audit_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the visit log to clean and quarantine partitions, and return counts per verdict."""
    audit_table = Table(
        spark, f"{output_dir or create_temp_folder(spark)}/audited_visits"
    )
    partition_value = when(col("verdict") == CLEAN, CLEAN).otherwise(QUARANTINE)
    audit_table.replace(
        validate_visits(load(spark, data_dir, "visits")).withColumn(
            PARTITION_COLUMN, partition_value
        )
    )
    return count_verdicts(audit_table.read())


def birth_year_repair_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely birth year for each donor with conflicting values."""
    return resolve_birth_years(load(spark, data_dir, "visits"))


def donor_id_variants_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt donor IDs, which can be mistaken for one-time donors."""
    return donor_id_variants(load(spark, data_dir, "visits"))


def heavy_donor_ids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder and shared IDs that account for 1% or more of a year's visits."""
    return heavy_donor_ids(load(spark, data_dir, "visits"))
