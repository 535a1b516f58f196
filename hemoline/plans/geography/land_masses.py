"""Group districts that share boundary points into land masses (connected components).

Most points are shared by a few districts, which are expanded into pairs. A hot point, such as a
vertex of a shape duplicated under many IDs, may be shared by millions. To avoid a quadratic
blowup, its districts are linked to the lowest shape ID and counted by signature: a hash of a
shape's hot points, stored in the ``kind`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    first,
    get,
    lit,
    sha2,
    sort_array,
    struct,
)

from hemoline.functions.numbers import total
from hemoline.operators.components import connected_components
from hemoline.operators.joins import join_counted, join_lookup
from hemoline.operators.summaries import sum_by_key
from hemoline.plans.geography.shapes import explode_rings
from hemoline.runtime.parallel import run_concurrently
from hemoline.runtime.workspace import materialize
from hemoline.sources.tables import load


def land_masses(shapes: DataFrame, hot_point_threshold: int = 16) -> DataFrame:
    """Return each shape's neighbour count and its land mass's lowest shape ID and size.

    Points occurring more than ``hot_point_threshold`` times are treated as hot keys. The
    threshold affects performance only, not the result.
    """
    shared_points = materialize(_find_shared_points(shapes, hot_point_threshold))
    edges = shared_points.withColumnsRenamed({"shape_id": "a", "first": "b"})
    components, neighbour_counts = run_concurrently(
        shapes.sparkSession,
        lambda: connected_components(edges, place=["x", "y"]),
        lambda: materialize(
            sum_by_key(_count_neighbours(shared_points), ["shape_id"], ["neighbours"])
        ),
    )
    members = materialize(
        shapes.select("shape_id")
        .unionByName(neighbour_counts, allowMissingColumns=True)
        .unionByName(
            components.withColumnRenamed("node", "shape_id"), allowMissingColumns=True
        )
        .groupBy("shape_id")
        .agg(
            total("neighbours").cast("int").alias("neighbours"),
            coalesce(F.max("component"), "shape_id").alias("component"),
        )
    )
    component_stats = members.groupBy("component").agg(
        F.min("shape_id").alias("mass_id"), count("*").alias("mass_size")
    )
    return join_counted(
        members, materialize(component_stats), "component", "mass_size"
    ).drop("component")


def _find_shared_points(shapes: DataFrame, hot_point_threshold: int) -> DataFrame:
    """Return one row per shape and shared point, with the point's lowest shape ID as ``first``."""
    vertices = explode_rings(shapes, "shape_id").select(
        "shape_id", explode("ring").alias("point")
    )
    # Adding zero normalizes -0.0 to 0.0.
    points = vertices.select(
        "shape_id",
        (get("point", 0) + 0.0).alias("x"),
        (get("point", 1) + 0.0).alias("y"),
    )
    shared_coords = (
        points.groupBy("x", "y")
        .agg(
            F.min("shape_id").alias("first"),
            F.max("shape_id").alias("last"),
            (count("*") > hot_point_threshold).alias("crowded"),
        )
        .filter(col("first") != col("last"))
        .drop("last")
    )
    return points.join(materialize(shared_coords), ["x", "y"]).distinct()


def _count_neighbours(shared_points: DataFrame) -> DataFrame:
    """Return partial ``neighbours`` counts, to be summed by ``shape_id``."""
    pairs = (
        shared_points.filter(~col("crowded"))
        .groupBy("x", "y")
        .agg(collect_list("shape_id").alias("few"))
        .select("few", explode("few").alias("shape_id"))
        .select(
            "shape_id", explode(array_remove("few", col("shape_id"))).alias("other")
        )
        .distinct()
    )
    unit_count_cols = ("shape_id", lit(1).alias("neighbours"))
    hot_points = shared_points.filter("crowded")
    if hot_points.isEmpty():
        return pairs.select(*unit_count_cols)

    # Shapes with the same hot points share a signature and touch the same shapes at those points.
    point_keys = sort_array(collect_list(concat_ws(" ", "x", "y"))).alias("spots")
    signature = sha2(array_join("spots", ";"), 256)
    signatures = materialize(
        hot_points.groupBy("shape_id").agg(point_keys).withColumn("kind", signature)
    )
    other_hot_points = signatures.select(
        col("shape_id").alias("other"), col("spots").alias("other_spots")
    )
    non_hot_pairs = (
        pairs.join(signatures, "shape_id", "left")
        .join(other_hot_points, "other", "left")
        .filter(~arrays_overlap("spots", "other_spots").eqNullSafe(True))
    )
    hot_neighbour_counts = join_lookup(
        signatures, materialize(_count_hot_point_neighbours(signatures)), "kind"
    )
    return non_hot_pairs.select(*unit_count_cols).union(
        hot_neighbour_counts.select("shape_id", "neighbours")
    )


def _count_hot_point_neighbours(signatures: DataFrame) -> DataFrame:
    """Count a shape's neighbours at hot points, once per signature (``kind``).

    A signature's hub is the hot point it shares with the most signatures. Shapes at the hub are
    counted in aggregate; only neighbouring signatures absent from the hub are enumerated.
    """
    signature_sizes = signatures.groupBy("kind").agg(
        count("*").alias("size"), first("spots").alias("spots")
    )
    signature_points = materialize(
        signature_sizes.select("kind", "size", explode("spots").alias("spot"))
    )
    point_stats = signature_points.groupBy("spot").agg(
        count("*").alias("kinds"), F.sum("size").alias("shapes")
    )
    hubs = materialize(
        join_lookup(signature_points, materialize(point_stats), "spot")
        .groupBy("kind")
        .agg(F.max(struct("kinds", "spot", "shapes")).alias("busiest"))
        .select("kind", col("busiest.spot").alias("hub"), "busiest.shapes")
    )
    hub_counts = hubs.select("kind", (col("shapes") - 1).alias("size"))
    partial_counts = hub_counts.union(_count_non_hub_neighbours(signature_points, hubs))
    return partial_counts.groupBy("kind").agg(F.sum("size").alias("neighbours"))


def _count_non_hub_neighbours(
    signature_points: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Count each signature's hot-point neighbours that are absent from its hub, as ``size``.

    These neighbours are enumerated per hub and point rather than per signature. Points with none
    are dropped, and signatures left with the same hub and points (``route``) share one count.
    """
    other_signatures = signature_points.withColumnRenamed("kind", "other")
    non_hub_points = materialize(
        signature_points.select("kind", "spot").join(hubs, "kind").filter("spot != hub")
    )
    non_hub_neighbours = materialize(
        non_hub_points.select("hub", "spot")
        .distinct()
        .join(other_signatures, "spot")
        .join(
            other_signatures.withColumnRenamed("spot", "hub"),
            ["other", "hub"],
            "left_anti",
        )
    )
    signature_groups = materialize(
        non_hub_points.join(
            non_hub_neighbours.select("hub", "spot").distinct(), ["hub", "spot"]
        )
        .groupBy("kind", "hub")
        .agg(sort_array(collect_list("spot")).alias("spots"))
        .withColumn("route", sha2(concat_ws(";", "hub", "spots"), 256))
    )
    group_neighbours = (
        signature_groups.dropDuplicates(["route"])
        .select("route", "hub", explode("spots").alias("spot"))
        .join(non_hub_neighbours, ["hub", "spot"])
        .select("route", "other", "size")
        .distinct()
    )
    neighbour_counts = materialize(sum_by_key(group_neighbours, ["route"], ["size"]))
    return join_lookup(
        signature_groups.select("kind", "route"), neighbour_counts, "route"
    ).select("kind", "size")


def land_masses_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group districts into land masses so map panels need no manually maintained list."""
    return land_masses(load(spark, data_dir, "district_shapes"))
