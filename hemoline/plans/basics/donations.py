"""The building blocks of the state map, the trend report and the flow diagram."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, date_sub, lit, replace

from hemoline.functions.numbers import (
    format_fixed,
    percent,
    format_percent,
    min_max_scale,
    total,
)
from hemoline.functions.records import make_struct
from hemoline.operators.dictionary import encode_labels
from hemoline.operators.joins import join_lookup
from hemoline.operators.series import monthly_means, trailing_days
from hemoline.operators.summaries import sum_by_key, drop_null_keys
from hemoline.plans.facilities.counts import (
    unpivot_blood_types,
    sum_by_hospital,
    sum_by_state,
    with_state,
)
from hemoline.plans.reports.regional import MAP_INPUTS, build_map_regions, state_totals
from hemoline.plans.reports.trend import TREND_MEASURES, daily_totals
from hemoline.rules import BLOOD_COLUMNS, DONOR_TYPE_COLUMNS, WINDOW_DAYS
from hemoline.runtime.workspace import materialize
from hemoline.sources.tables import load, load_all


def compute_hospital_shares(counts: DataFrame) -> DataFrame:
    """Compute each hospital's all-time total, ``pct``, colour ``intensity`` and chart ``label``."""
    hospitals = sum_by_key(counts, ["hospital"], ["daily"])
    global_stats = make_struct(
        min=F.min("daily"), max=F.max("daily"), sum=F.sum("daily")
    )
    share = format_percent("daily", "all.sum", 2)
    label = concat("hospital", lit(": "), "daily", lit(" ("), share, lit("%)"))
    return hospitals.withColumn("all", hospitals.agg(global_stats).scalar()).select(
        "hospital",
        col("daily").alias("total_donation"),
        percent("daily", "all.sum").alias("pct"),
        min_max_scale(col("daily"), col("all.min"), col("all.max")).alias("intensity"),
        coalesce(label, lit("")).alias("label"),
    )


def lookup_enrich_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each facility report with its hospital's state."""
    counts, lookup = load_all(spark, data_dir, "facility_daily", "facility_state")
    return with_state(counts, lookup).select(*counts.columns, "state")


def trailing_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility reports in the trailing window used by the state map."""
    return trailing_days(
        load(spark, data_dir, "facility_daily"), "report_date", WINDOW_DAYS
    )


def subtract_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of the 49-day window ending on each hospital's latest report date."""
    latest_date = F.max("report_date")
    by_hospital = load(spark, data_dir, "facility_daily").groupBy("hospital")
    return by_hospital.agg(
        date_sub(latest_date, WINDOW_DAYS).alias("window_start"),
        latest_date.alias("window_end"),
    )


def sum_by_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 49-day total per state, including states with no shape on the map."""
    return state_totals(*load_all(spark, data_dir, "facility_daily", "facility_state"))


def join_dimension_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each map shape to its state's all-time donation total."""
    counts, lookup, shapes = load_all(spark, data_dir, *MAP_INPUTS)
    state_donations = sum_by_state(counts, lookup, ["daily"])
    joined = build_map_regions(shapes).join(state_donations, "state", "left")
    return joined.select("feature_pos", "state", col("daily").alias("total_donation"))


def global_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and sum of the daily donation totals."""
    return daily_totals(load(spark, data_dir, "facility_daily")).agg(
        F.min("daily").alias("lowest"),
        F.max("daily").alias("highest"),
        total("daily").alias("total"),
    )


def share_of_total_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's share of all donations."""
    return compute_hospital_shares(load(spark, data_dir, "facility_daily")).drop(
        "intensity", "label"
    )


def share_of_subtotal_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's share of its state's donations, excluding null report dates."""
    counts, lookup = load_all(spark, data_dir, "facility_daily", "facility_state")
    hospitals = materialize(
        sum_by_hospital(drop_null_keys(counts, "report_date"), lookup, ["daily"])
    )
    states = materialize(
        hospitals.groupBy("state").agg(F.sum("daily").alias("state_total"))
    )
    return join_lookup(hospitals, states, "state").select(
        "state",
        "hospital",
        col("daily").alias("total_donation"),
        percent("daily", "state_total").alias("state_pct"),
    )


def min_max_scale_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each hospital's donations to a colour intensity from 0 to 1."""
    return compute_hospital_shares(load(spark, data_dir, "facility_daily")).drop(
        "pct", "label"
    )


def compose_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each hospital's chart label from its name, total and share; empty if the share is null."""
    return compute_hospital_shares(load(spark, data_dir, "facility_daily")).select(
        "hospital", "label"
    )


def daily_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum donations per date, by blood type and overall."""
    return daily_totals(load(spark, data_dir, "facility_daily"))


def resample_monthly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend report's monthly means over the full history."""
    return monthly_means(
        daily_totals(load(spark, data_dir, "facility_daily")), "report_date"
    )


def round_fixed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the full monthly trend to one decimal place, as displayed in its chart."""
    rounded = {
        name: format_fixed(col(name), 1).cast("double") for name in TREND_MEASURES
    }
    return resample_monthly_query(spark, data_dir).withColumns(rounded)


def unpivot_measures_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each facility report to one row per donor type, keeping null counts."""
    counts = load(spark, data_dir, "facility_daily")
    return counts.unpivot(
        ["report_date", "hospital"], DONOR_TYPE_COLUMNS, "measure", "donations"
    )


def replace_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum donations per hospital and blood type, stripping the ``blood_`` prefix from the type."""
    hospitals = sum_by_key(
        load(spark, data_dir, "facility_daily"), ["hospital"], BLOOD_COLUMNS
    )
    unpivoted = hospitals.unpivot("hospital", BLOOD_COLUMNS, "blood_type", "donations")
    return unpivoted.withColumn("blood_type", replace("blood_type", lit("blood_")))


def sum_edges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all-time donations for each direct edge from a state to a blood type."""
    counts, lookup = load_all(spark, data_dir, "facility_daily", "facility_state")
    return unpivot_blood_types(sum_by_state(counts, lookup, BLOOD_COLUMNS), "state")


def encode_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the state and hospital of each daily count as IDs from a shared dictionary."""
    enriched = with_state(
        *load_all(spark, data_dir, "facility_daily", "facility_state")
    )
    labels = {"state_id": (0, col("state")), "hospital_id": (1, col("hospital"))}
    _, encoded = encode_labels(
        enriched.select("report_date", "state", "hospital", "daily"), labels
    )
    return encoded.select("report_date", *labels, "daily")
