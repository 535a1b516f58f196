"""Completeness checks for the manual hospital lookup. State reports omit unmatched hospitals.

Counts are aggregated by hospital name first, so the joins here have one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct

from hemoline.functions.numbers import total
from hemoline.functions.text import normalise_name
from hemoline.operators.near_matches import find_near_matches
from hemoline.operators.summaries import collect_by_key, drop_null_keys
from hemoline.plans.reports.regional import MAP_INPUTS, build_map_regions
from hemoline.rules import STATE_MAP, MapLayout
from hemoline.runtime.parallel import run_concurrently
from hemoline.runtime.workspace import materialize
from hemoline.sources.tables import load_all


def build_facility_roster(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each reporting hospital with its activity and whether it is in the lookup."""
    activity = _summarize_activity(counts)
    joined = activity.join(lookup.withColumn("listed", lit(True)), "hospital", "left")
    is_listed = isnotnull("listed").alias("listed")
    return joined.select("hospital", is_listed, "state", *activity.columns[1:])


def compute_state_coverage(
    counts: DataFrame,
    lookup: DataFrame,
    shapes: DataFrame,
    layout: MapLayout = STATE_MAP,
) -> DataFrame:
    """Return shape, hospital and donation coverage for each state on the map or in the lookup."""
    hospitals = lookup.join(_summarize_activity(counts), "hospital", "left")
    regions = build_map_regions(shapes, layout).select("state", "feature_pos")
    return (
        drop_null_keys(
            hospitals.unionByName(regions, allowMissingColumns=True), "state"
        )
        .groupBy("state")
        .agg(
            (count("feature_pos") > 0).alias("has_shape"),
            count("hospital").alias("listed_hospitals"),
            count("reports").alias("reporting_hospitals"),
            total("total_donation").alias("total_donation"),
            F.max("last_date").alias("last_report"),
        )
    )


def suggest_lookup_matches(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Suggest the closest lookup entry for each unmatched hospital name.

    Matching ignores case and spacing, and allows an edit distance of up to two.
    """
    normalised_name = normalise_name(col("hospital")).alias("text")
    unmatched_activity = (
        drop_null_keys(_summarize_activity(counts), "hospital")
        .join(lookup, "hospital", "left_anti")
        .select(
            "hospital", col("total_donation").alias("lost_donations"), normalised_name
        )
    )
    first_entry = F.min(struct("hospital", "state")).alias("listing")
    deduped_lookup = collect_by_key(
        lookup.select("*", normalised_name), ["text"], first_entry
    )
    unmatched, entries = run_concurrently(
        counts.sparkSession,
        lambda: materialize(unmatched_activity),
        lambda: materialize(deduped_lookup),
    )

    unmatched_names = unmatched.select("text").distinct()
    lookup_names = entries.select("text")
    # Exact matches skip the fuzzy search. The join below drops candidates not in the lookup.
    exact_candidates = unmatched_names.select("text", "text", lit(0)).toDF(
        "probe", "entry", "distance"
    )
    near_matches = find_near_matches(
        unmatched_names.join(lookup_names, "text", "left_anti"), lookup_names
    )
    best_matches = (
        near_matches.unionByName(exact_candidates)
        .join(entries.withColumnRenamed("text", "entry"), "entry")
        .groupBy(col("probe").alias("text"))
        .agg(F.min(struct("distance", "listing")).alias("best"))
    )
    return unmatched.join(best_matches, "text", "left").select(
        "hospital",
        "lost_donations",
        col("best.listing.hospital").alias("suggestion"),
        "best.distance",
        "best.listing.state",
    )


def _summarize_activity(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hospital").agg(
        count("*").alias("reports"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        total("daily").alias("total_donation"),
    )


def facility_roster_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reporting hospital with its state and activity."""
    return build_facility_roster(
        *load_all(spark, data_dir, "facility_daily", "facility_state")
    )


def state_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report state map coverage, including shapes without data and donations without a shape."""
    return compute_state_coverage(*load_all(spark, data_dir, *MAP_INPUTS))


def lookup_suggestions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely lookup entry for each misspelt hospital name."""
    return suggest_lookup_matches(
        *load_all(spark, data_dir, "facility_daily", "facility_state")
    )
