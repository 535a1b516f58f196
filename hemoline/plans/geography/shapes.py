"""Areas, centroids and bounding boxes. Per-shape metrics are computed without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode

from hemoline.functions.geometry import bounding_box, compute_centroid, extract_points
from hemoline.functions.numbers import or_zero
from hemoline.operators.summaries import drop_null_keys
from hemoline.sources.tables import load


def compute_shape_centroids(
    shapes: DataFrame, keep_cols: Sequence[str] = ("shape_id",)
) -> DataFrame:
    """Compute each shape's ``area`` and centroid, excluding holes."""
    return shapes.withColumn("centre", compute_centroid(col("geometry"))).select(
        *keep_cols,
        or_zero("centre.area").alias("area"),
        col("centre.x").alias("centroid_x"),
        col("centre.y").alias("centroid_y"),
    )


def compute_group_bounds(shapes: DataFrame, group_col: str) -> DataFrame:
    """Compute the shape count and combined bounding box of each group."""
    points = drop_null_keys(shapes, group_col).select(
        group_col, extract_points(col("geometry")).alias("points")
    )
    return (
        points.withColumns(bounding_box(col("points")))
        .groupBy(group_col)
        .agg(
            count("*").alias("shapes"),
            F.min("min_x").alias("min_x"),
            F.min("min_y").alias("min_y"),
            F.max("max_x").alias("max_x"),
            F.max("max_y").alias("max_y"),
        )
    )


def explode_rings(shapes: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per ``ring``, with ``keep_cols``, ``polygon_pos`` and ``ring_pos``."""
    polygons = shapes.select(
        *keep_cols, posexplode("geometry").alias("polygon_pos", "polygon")
    )
    return polygons.select(
        *keep_cols, "polygon_pos", posexplode("polygon").alias("ring_pos", "ring")
    )


def shape_centroids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's area and its centroid for label placement."""
    return compute_shape_centroids(load(spark, data_dir, "district_shapes"))


def group_bounds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of each state's districts."""
    return compute_group_bounds(load(spark, data_dir, "district_shapes"), "state")
