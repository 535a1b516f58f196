"""The retention report: how many donors returned, and how often.

The functions take the output of ``compute_visit_frequency``, so a run can reuse it across reports.
If it has a ``donors`` column, that column is used as the row weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from hemoline.functions.bands import Bands
from hemoline.functions.numbers import sum_across_columns, format_percent, total
from hemoline.functions.records import explode_records, make_struct
from hemoline.operators.summaries import histogram
from hemoline.plans.donors.visit_log import compute_visit_frequency
from hemoline.rules import FREQUENCY_BANDS
from hemoline.sources.tables import load

# Frequency band labels for the outer ring. The first band contains the one-time donors.
RING_SEGMENTS = FREQUENCY_BANDS.relabel("1", "2-3", "4-7", "8+")
INNER_SEGMENTS = ("Repeater", "One Time")


def retention_mix(frequency: DataFrame, segments: Bands = RING_SEGMENTS) -> DataFrame:
    """Build two-ring chart data: repeat vs. one-time donors (inner) and frequency bands (outer).

    Inner percentages are relative to all donors and outer percentages to repeat donors, so the
    outer segment for one-time donors has a null percentage and an empty label.
    """
    denominator = when(col("ring") == "inner", col("everyone")).when(
        col("segment") != segments.labels[0], col("repeaters")
    )
    pct = format_percent("donors", denominator, 1)
    label = coalesce(concat("segment", lit(" ("), pct, lit("%)")), lit(""))
    return _count_ring_segments(frequency, segments).select(
        "ring",
        "segment",
        "donors",
        pct.cast("double").alias("pct"),
        label.alias("label"),
    )


def compute_frequency_mix(
    frequency: DataFrame, segments: Bands = RING_SEGMENTS
) -> DataFrame:
    """Return the same segments as ``retention_mix``, each as a percentage of all donors."""
    pct = format_percent("donors", "everyone", 2).cast("double")
    return _count_ring_segments(frequency, segments).select(
        "ring", "segment", "donors", pct.alias("pct")
    )


def build_frequency_histogram(
    frequency: DataFrame, max_donations: int = 20, bins: int = 21
) -> DataFrame:
    """Build a histogram of donation counts for donors with at most ``max_donations``."""
    filtered = frequency.filter(col("donation_count") <= max_donations)
    return histogram(filtered, "donation_count", bins).withColumnRenamed(
        "rows", "donors"
    )


def _count_ring_segments(frequency: DataFrame, segments: Bands) -> DataFrame:
    weight = col("donors") if "donors" in frequency.columns else lit(1)
    conditions = segments.conditions(col("donation_count"))
    band_counts = frequency.agg(
        *(
            total(when(condition, weight)).alias(name)
            for name, condition in conditions.items()
        )
    )
    band_columns = [band_counts[index] for index in range(len(segments.labels))]
    one_time_donors = band_columns[0]
    repeat_donors = sum_across_columns(band_columns[1:])
    slices = [
        *(
            ("inner", label, donors)
            for label, donors in zip(INNER_SEGMENTS, (repeat_donors, one_time_donors))
        ),
        *(
            ("outer", label, donors)
            for label, donors in zip(segments.labels, band_columns)
        ),
    ]
    return band_counts.select(
        explode_records(
            make_struct(ring=ring, segment=name, donors=donors)
            for ring, name, donors in slices
        ),
        repeat_donors.alias("repeaters"),
        (one_time_donors + repeat_donors).alias("everyone"),
    )


def retention_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retention report: one-time vs. repeat donors, and repeat donors by frequency."""
    return retention_mix(compute_visit_frequency(load(spark, data_dir, "visits")))


def frequency_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frequency band as a percentage of all donors."""
    return compute_frequency_mix(
        compute_visit_frequency(load(spark, data_dir, "visits"))
    )


def frequency_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of donation counts for donors with up to 20 donations."""
    return build_frequency_histogram(
        compute_visit_frequency(load(spark, data_dir, "visits"))
    )
