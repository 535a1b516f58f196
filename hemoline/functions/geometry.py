"""Planar geometry expressions over arrays nested as polygon, ring, point, x/y.

The first ring of a polygon is its exterior and the rest are holes. Either winding order is valid.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    exists,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    signum,
    size,
    transform,
    when,
)

from hemoline.functions.records import make_struct

BOUNDS = ("min_x", "min_y", "max_x", "max_y")

_SHOELACE_FIELDS = ("double_area", "moment_x", "moment_y", "noise")


def extract_rings(geometry: Column) -> Column:
    """Flatten a geometry into an array of its rings."""
    return flatten(array_compact(geometry))


def extract_points(geometry: Column) -> Column:
    """Flatten a geometry into an array of its points."""
    return flatten(array_compact(extract_rings(geometry)))


def bounding_box(points: Column) -> dict[str, Column]:
    """Return the four ``BOUNDS`` of an array of points, each null if the array is empty."""
    xs = transform(points, lambda point: get(point, 0))
    ys = transform(points, lambda point: get(point, 1))
    return dict(
        zip(BOUNDS, (array_min(xs), array_min(ys), array_max(xs), array_max(ys)))
    )


def compute_centroid(geometry: Column) -> Column:
    """Return a struct of ``area`` and centroid ``x`` and ``y``, or null if the area is zero.

    An area within the floating-point error of its coordinates is treated as zero, so a
    degenerate ring has no centroid.
    """

    def compute_ring_sums(polygon: Column) -> Column:
        rings = transform(polygon, lambda ring: F.filter(ring, _has_both_coordinates))
        return transform(rings, _shoelace_sums)

    def add_ring(acc: Column, ring: Column) -> Column:
        updated = make_struct(
            **{name: acc[name] + ring[name] for name in _SHOELACE_FIELDS}
        )
        return when(ring.isNull(), acc).otherwise(updated)

    def finish(acc: Column) -> Column:
        weight = acc["double_area"]
        centroid = make_struct(
            area=weight / 2, x=acc["moment_x"] / weight, y=acc["moment_y"] / weight
        )
        return when(F.abs(weight) > acc["noise"], centroid)

    ring_sums = flatten(transform(array_compact(geometry), compute_ring_sums))
    return aggregate(
        ring_sums, make_struct(**dict.fromkeys(_SHOELACE_FIELDS, 0.0)), add_ring, finish
    )


def _has_both_coordinates(point: Column) -> Column:
    return isnotnull(get(point, 0) + get(point, 1))


def _shoelace_sums(ring: Column, ring_pos: Column) -> Column:
    """Compute a ring's shoelace sums, signed positive for an exterior and negative for a hole.

    Using the ring's first point as the origin preserves precision for small shapes with large
    coordinates and makes the closing edge contribute zero.
    """
    x0 = get(get(ring, 0), 0)
    y0 = get(get(ring, 0), 1)
    offsets = transform(ring, lambda p: make_struct(x=get(p, 0) - x0, y=get(p, 1) - y0))

    def add_edge(acc: Column, point: Column) -> Column:
        x, y = point["x"], point["y"]
        cross = acc["x"] * y - x * acc["y"]
        return make_struct(
            x=x,
            y=y,
            cross=acc["cross"] + cross,
            along_x=acc["along_x"] + (acc["x"] + x) * cross,
            along_y=acc["along_y"] + (acc["y"] + y) * cross,
            reach=acc["reach"] + F.abs(x) + F.abs(y),
        )

    def finish(acc: Column) -> Column:
        sign = signum(acc["cross"]) * when(ring_pos == 0, 1).otherwise(-1)
        magnitude = F.abs(x0) + F.abs(y0) + acc["reach"] / greatest(size(ring), lit(1))
        sums = make_struct(
            double_area=sign * acc["cross"],
            moment_x=sign * (acc["along_x"] / 3 + x0 * acc["cross"]),
            moment_y=sign * (acc["along_y"] / 3 + y0 * acc["cross"]),
            noise=acc["reach"] * magnitude * sys.float_info.epsilon,
        )
        return when(acc["cross"] != 0, sums)

    initial = make_struct(x=0.0, y=0.0, cross=0.0, along_x=0.0, along_y=0.0, reach=0.0)
    return aggregate(offsets, initial, add_edge, finish)


def polygon_covers(rings: Column, x: Column, y: Column) -> Column:
    """Check whether a point is on any of a polygon's rings or in its interior, excluding holes.

    ``rings`` holds structs of ``hole`` and ``edges`` (``x1``, ``y1``, ``x2``, ``y2``). The test
    uses ray casting, so edges whose y range does not include the point may be omitted.
    """

    def cross_product(edge: Column) -> Column:
        dx = edge["x2"] - edge["x1"]
        dy = edge["y2"] - edge["y1"]
        return dx * (y - edge["y1"]) - dy * (x - edge["x1"])

    def is_on_edge(edge: Column) -> Column:
        return (
            y.between(least(edge["y1"], edge["y2"]), greatest(edge["y1"], edge["y2"]))
            & x.between(least(edge["x1"], edge["x2"]), greatest(edge["x1"], edge["x2"]))
            & (cross_product(edge) == 0)
        )

    def crosses_ray(edge: Column) -> Column:
        return ((edge["y1"] > y) != (edge["y2"] > y)) & (
            (cross_product(edge) > 0) == (edge["y2"] > y)
        )

    def contains_point(ring: Column) -> Column:
        return size(F.filter(ring["edges"], crosses_ray)) % 2 == 1

    in_exterior_ring = exists(rings, lambda ring: ~ring["hole"] & contains_point(ring))
    in_hole = exists(rings, lambda ring: ring["hole"] & contains_point(ring))
    return (in_exterior_ring & ~in_hole) | exists(
        rings, lambda ring: exists(ring["edges"], is_on_edge)
    )
