"""Simplify boundaries for rendering with the Douglas-Peucker algorithm.

Rings are distributed across Spark tasks, and simplification is vectorized over each Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hemoline.plans.geography.shapes import explode_rings
from hemoline.runtime.kernels import runs_in_tasks
from hemoline.sources.tables import load

MIN_RING_POINTS = 4

_SIMPLIFIED_POINTS_SCHEMA = (
    "shape_id bigint, polygon_pos int, ring_pos int, point_pos int, x double, y double"
)


def simplify_boundaries(shapes: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Return one row per retained point, with its position in the original geometry.

    Every dropped point is within ``tolerance`` times the ring's bounding box diagonal of the
    simplified ring. Each ring retains both endpoints and at least ``MIN_RING_POINTS`` points,
    if it has that many. Points with a missing coordinate are dropped.
    """
    rings = explode_rings(shapes, "shape_id")
    return rings.mapInArrow(
        partial(_simplify_batches, tolerance=tolerance), _SIMPLIFIED_POINTS_SCHEMA
    )


@runs_in_tasks
def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_idx, point_pos, x, y = _extract_valid_points(batch["ring"])
        _, starts, sizes = np.unique(row_idx, return_index=True, return_counts=True)
        width, height = (
            np.fmax.reduceat(v, starts) - np.fmin.reduceat(v, starts) for v in (x, y)
        )
        tolerances = np.repeat(tolerance * np.hypot(width, height), sizes)
        keep_mask = _simplify_rings(x + 1j * y, starts, sizes, tolerances)
        keys = batch.drop_columns(["ring"]).take(row_idx[keep_mask])
        yield pa.record_batch(
            [*keys.columns, point_pos[keep_mask], x[keep_mask], y[keep_mask]],
            names=[*keys.column_names, "point_pos", "x", "y"],
        )


def _extract_valid_points(rings: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return the row index, position in the ring, x and y of each point with finite coordinates."""
    sizes = rings.value_lengths().fill_null(0).to_numpy()
    row_idx = np.repeat(np.arange(len(sizes)), sizes)
    point_pos = np.arange(len(row_idx)) - (np.cumsum(sizes) - sizes)[row_idx]
    coords = pc.list_slice(
        rings.flatten().fill_null([]), 0, 2, return_fixed_size_list=True
    )
    x, y = coords.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2).T
    is_valid = np.isfinite(x + y)
    return (
        row_idx[is_valid],
        point_pos[is_valid].astype(np.int32),
        x[is_valid],
        y[is_valid],
    )


def _simplify_rings(
    points: np.ndarray, starts: np.ndarray, sizes: np.ndarray, tolerances: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``points`` to keep, given concatenated rings as complex numbers."""
    keep_mask = np.repeat(sizes <= MIN_RING_POINTS, sizes)
    keep_mask[starts] = keep_mask[starts + sizes - 1] = True
    _split_until_within_tolerance(points, keep_mask, tolerances)
    is_degenerate = np.add.reduceat(keep_mask, starts) < np.minimum(
        sizes, MIN_RING_POINTS
    )
    for start, size in zip(starts[is_degenerate], sizes[is_degenerate]):
        ring = slice(start, start + size)
        while keep_mask[ring].sum() < MIN_RING_POINTS:
            _retain_extra_point(points[ring], keep_mask[ring], tolerances[ring])
    return keep_mask


def _split_until_within_tolerance(
    points: np.ndarray, keep_mask: np.ndarray, tolerances: np.ndarray
) -> None:
    """Split segments at their furthest point until all are within tolerance.

    Updates ``keep_mask`` in place.
    """
    pending_idx = np.flatnonzero(~keep_mask)
    while len(pending_idx):
        kept_idx = np.flatnonzero(keep_mask)
        segment_idx = np.searchsorted(kept_idx, pending_idx)
        distance = _distance_to_segment(
            points[pending_idx],
            points[kept_idx[segment_idx - 1]],
            points[kept_idx[segment_idx]],
        )
        max_distance = np.zeros(len(kept_idx))
        np.fmax.at(max_distance, segment_idx, distance)
        needs_split = max_distance[segment_idx] > tolerances[pending_idx]
        furthest_idx = np.flatnonzero(
            needs_split & (distance == max_distance[segment_idx])
        )
        keep_mask[
            pending_idx[
                furthest_idx[np.diff(segment_idx[furthest_idx], prepend=-1) > 0]
            ]
        ] = True
        pending_idx = pending_idx[needs_split & ~keep_mask[pending_idx]]


def _retain_extra_point(
    points: np.ndarray, keep_mask: np.ndarray, tolerances: np.ndarray
) -> None:
    """Add a point to a degenerate ring, choosing the one that forces the fewest further splits.

    Updates ``keep_mask`` in place.
    """
    best_mask = np.ones_like(keep_mask)
    for candidate_idx in np.flatnonzero(~keep_mask):
        candidate_mask = keep_mask.copy()
        candidate_mask[candidate_idx] = True
        _split_until_within_tolerance(points, candidate_mask, tolerances)
        best_mask = min(best_mask, candidate_mask, key=np.sum)
        if best_mask.sum() == keep_mask.sum() + 1:
            break
    keep_mask[:] = best_mask


def _distance_to_segment(
    points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to the segment between ``start`` and ``end``."""
    segment, offset = end - start, points - start
    projection = np.divide(
        offset, segment, out=np.zeros_like(offset), where=segment != 0
    ).real
    return np.abs(offset - np.clip(projection, 0, 1) * segment)


def simplify_boundaries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify district boundaries to within 2% of each ring's bounding box diagonal."""
    return simplify_boundaries(load(spark, data_dir, "district_shapes"))
