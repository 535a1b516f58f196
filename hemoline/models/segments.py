"""Segment donors by frequency, recency and tenure.

k-means runs on a grid of weighted cells rather than on individual donors. The grid size is fixed,
so the donor table is scanned a few times in total instead of once per iteration.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    element_at,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    size,
    stddev_pop,
    struct,
)

from hemoline.functions.numbers import sum_across_columns
from hemoline.plans.donors.visit_log import load_histories
from hemoline.runtime.workspace import checkpoint, materialize
from hemoline.sources.store import publish

# Cells are 0.1 standard deviations wide; out-of-range values are clamped to the outermost cells.
_CELLS_PER_DEVIATION = 10
_MAX_CELL_INDEX = 40


def donor_segments(
    histories: DataFrame,
    num_segments: int = 5,
    max_attempts: int = 4,
    target_ratio: float = 0.2,
) -> DataFrame:
    """Return each donor's visit days, recency, tenure and ``segment`` (0 is the most frequent).

    k-means runs with up to ``max_attempts`` seeds, stopping once the ratio of within-cluster to
    total variance is at most ``target_ratio``.
    """
    first_visit = element_at("days", 1)
    last_visit = element_at("days", -1)
    donors = materialize(
        histories.select(
            "donor_id",
            size("days").alias("visit_days"),
            datediff("today", last_visit).alias("recency_days"),
            datediff(last_visit, first_visit).alias("tenure_days"),
        )
    )
    features, sum_of_squares = _standardise_features(donors)
    if not features:
        return donors.withColumn("segment", lit(0))
    centroids = _fit_centroids(
        _build_grid(donors, features),
        num_segments,
        max_attempts,
        target_ratio * sum_of_squares,
    )
    scaled = donors.withColumn("point", array(*features))
    distances = array(
        *(_squared_distance(col("point"), centroid) for centroid in centroids)
    )
    nearest = array_position("distances", array_min("distances")).cast("int") - 1
    with_distances = scaled.withColumn("distances", distances)
    return with_distances.select(*donors.columns, nearest.alias("segment"))


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid.

    Visit days use a geometric mean because they are clustered on a log scale.
    """
    return segmented.groupBy("segment").agg(
        count("*").alias("donors"),
        exp(avg(log("visit_days"))).alias("visit_days"),
        avg("recency_days").alias("recency_days"),
        avg("tenure_days").alias("tenure_days"),
    )


def _standardise_features(donors: DataFrame) -> tuple[list[Column], int]:
    """Return the non-constant features as z-scores, and their total sum of squares."""
    features = [log("visit_days"), col("recency_days"), col("tenure_days")]
    moments = (struct(avg(f), stddev_pop(f), F.min(f) < F.max(f)) for f in features)
    num_donors, *stats = donors.agg(count("*"), *moments).first()
    scaled = [
        (f - mean) / stddev
        for f, (mean, stddev, varies) in zip(features, stats)
        if varies
    ]
    return scaled, num_donors * len(scaled)


def _build_grid(donors: DataFrame, features: list[Column]) -> DataFrame:
    """Return the non-empty grid cells (at most 81 per dimension), sorted for a reproducible fit."""
    bound = lit(_MAX_CELL_INDEX)
    bins = [
        least(greatest(floor(f * _CELLS_PER_DEVIATION), -bound), bound)
        for f in features
    ]
    cells = donors.groupBy(array(*bins).alias("cell")).agg(
        array(*(F.round(avg(f), 6) for f in features)).alias("centre"),
        count("*").alias("donors"),
    )
    ordered = cells.repartition(1).sortWithinPartitions("cell")
    return checkpoint(
        ordered.select(array_to_vector(col("centre")).alias("features"), "donors")
    )


def _fit_centroids(
    grid: DataFrame, k: int, max_attempts: int, target_cost: float
) -> list[list[float]]:
    fits = []
    for seed in range(max_attempts):
        model = KMeans(k=k, weightCol="donors", seed=seed, maxIter=50, tol=0.01).fit(
            grid
        )
        fits.append(
            (model.summary.trainingCost, [c.tolist() for c in model.clusterCenters()])
        )
        if fits[-1][0] <= target_cost:
            break
    return sorted(min(fits)[1], reverse=True)


def _squared_distance(point: Column, centroid: list[float]) -> Column:
    return sum_across_columns(
        (point[i] - value) * (point[i] - value) for i, value in enumerate(centroid)
    )


def donor_segments_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster donors into five segments and write each segment's size and centroid."""
    segmented = donor_segments(load_histories(spark, data_dir))
    publish(segment_profiles(segmented), output_dir, "segment_profiles")
    return segmented
