"""Point-in-polygon lookup of the region containing each point.

Boundary edges are indexed by the horizontal strips they cross. Each point is joined to its strip
and tested against only that strip's edges rather than entire regions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from hemoline.functions.geometry import polygon_covers
from hemoline.operators.joins import join_lookup
from hemoline.operators.series import explode_with_neighbours
from hemoline.plans.geography.shapes import explode_rings
from hemoline.runtime.workspace import materialize
from hemoline.sources.tables import load_all


def locate_points(
    points: DataFrame, regions: DataFrame, num_strips: int = 1024
) -> DataFrame:
    """Add the ``region`` (``feature_pos`` and ``name``) that contains each point ``x``, ``y``.

    Boundary points count as inside. If several regions match, the first in file order is used.
    """
    edges = _extract_edges(regions)
    min_y, max_y = edges.agg(F.min("y1"), F.max("y1")).first()
    strip_height = (max_y - min_y) / num_strips if max_y != min_y else 1.0

    def get_strip_id(y: Column) -> Column:
        return when(y.between(min_y, max_y), floor((y - min_y) / strip_height))

    x, y = col("x"), col("y")

    def covers_point(polygon: Column) -> Column:
        return x.between(polygon["left"], polygon["right"]) & polygon_covers(
            polygon["rings"], x, y
        )

    strip_index = materialize(_group_edges_by_strip(edges, get_strip_id))
    candidates = join_lookup(
        points.withColumn("strip", get_strip_id(y)), strip_index, "strip", how="left"
    )
    region = array_min(F.filter("polygons", covers_point)["region"])
    return candidates.select(*points.columns, region.alias("region"))


def locate_districts(districts: DataFrame, states: DataFrame) -> DataFrame:
    """Find the state containing each district's first point and compare it with ``state``."""
    first_point = get(get(get("geometry", 0), 0), 0)
    district_points = districts.select(
        "shape_id",
        "state",
        get(first_point, 0).alias("x"),
        get(first_point, 1).alias("y"),
    )
    located_state = col("region.name")
    return locate_points(district_points, states).select(
        "shape_id",
        "region.feature_pos",
        located_state.alias("located_state"),
        coalesce(located_state == col("state"), lit(False)).alias("agrees"),
    )


def _extract_edges(regions: DataFrame) -> DataFrame:
    rings = explode_rings(
        regions.withColumn("region", struct("feature_pos", "name")), "region"
    )
    start = col("point")
    end = coalesce("following", get("ring", 0))
    return (
        explode_with_neighbours(rings, "ring", "point")
        .select(
            "region",
            "polygon_pos",
            "ring_pos",
            get(start, 0).alias("x1"),
            get(start, 1).alias("y1"),
            get(end, 0).alias("x2"),
            get(end, 1).alias("y2"),
        )
        .dropna()
    )


def _group_edges_by_strip(
    edges: DataFrame, get_strip_id: Callable[[Column], Column]
) -> DataFrame:
    """Collect the polygons intersecting each strip, keeping only the edges that intersect it."""
    strip_ids = sequence(get_strip_id(col("y1")), get_strip_id(col("y2")))
    ring = struct((col("ring_pos") > 0).alias("hole"), "edges")
    return (
        edges.withColumn("strip", explode(strip_ids))
        .repartition("strip")
        .groupBy("strip", "region", "polygon_pos", "ring_pos")
        .agg(
            collect_list(struct("x1", "y1", "x2", "y2")).alias("edges"),
            F.min(least("x1", "x2")).alias("left"),
            F.max(greatest("x1", "x2")).alias("right"),
        )
        .groupBy("strip", "region", "polygon_pos")
        .agg(
            collect_list(ring).alias("rings"),
            F.min("left").alias("left"),
            F.max("right").alias("right"),
        )
        .groupBy("strip")
        .agg(collect_list(struct("region", "left", "right", "rings")).alias("polygons"))
    )


def locate_districts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each district's recorded state against the state that contains it."""
    return locate_districts(
        *load_all(spark, data_dir, "district_shapes", "state_shapes")
    )
