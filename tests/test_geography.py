import math
import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from hemoline.catalog import get_reference_sql
from hemoline.plans.geography.land_masses import land_masses, land_masses_query
from hemoline.plans.geography.locate import locate_points
from hemoline.plans.geography.shapes import compute_shape_centroids
from hemoline.plans.geography.simplify import simplify_boundaries
from hemoline.sources.tables import load
from tests.awkward import square
from tests.support import assert_matches_sql, make_df, collect_sorted_rows, write_tables


def make_district_rows(*rings):
    return [(shape_id, None, None, [[ring]]) for shape_id, ring in enumerate(rings)]


def make_zigzag(height):
    return [[0, 0], *([x, height * (-1) ** x] for x in range(1, 100)), [100, 0]]


def distance_to_segment(point, start, end):
    dx, dy = end[0] - start[0], end[1] - start[1]
    dot_product = (point[0] - start[0]) * dx + (point[1] - start[1]) * dy
    fraction = min(max(dot_product / (dx**2 + dy**2), 0), 1) if start != end else 0
    return math.dist(point, (start[0] + fraction * dx, start[1] + fraction * dy))


def reference_point_count(ring, tolerance):
    distances = [distance_to_segment(point, ring[0], ring[-1]) for point in ring]
    if len(ring) < 3 or max(distances) <= tolerance:
        return 2
    split_index = distances.index(max(distances))
    halves = (ring[: split_index + 1], ring[split_index:])
    return sum(reference_point_count(half, tolerance) for half in halves) - 1


def compute_tolerance(ring):
    return 0.02 * math.hypot(*(max(axis) - min(axis) for axis in zip(*ring)))


def is_within_tolerance(ring, positions):
    tolerance = compute_tolerance(ring)
    return all(
        distance_to_segment(point, ring[start], ring[end]) <= tolerance
        for start, end in pairwise(positions)
        for point in ring[start:end]
    )


def assert_valid_simplification(shapes):
    simplified_rings = defaultdict(dict)
    for *ring_key, position, x, y in collect_sorted_rows(simplify_boundaries(shapes)):
        simplified_rings[tuple(ring_key)][position] = [x, y]
    original_rings = defaultdict(dict)
    for shape in shapes.collect():
        for polygon_pos, polygon in enumerate(shape.geometry or []):
            for ring_pos, ring in enumerate(polygon or []):
                for position, point in enumerate(ring or []):
                    if point and None not in point:
                        original_rings[shape.shape_id, polygon_pos, ring_pos][
                            position
                        ] = point
    assert simplified_rings.keys() == original_rings.keys()
    for key, points in original_rings.items():
        assert all(
            points[position] == point
            for position, point in simplified_rings[key].items()
        )
        ring = list(points.values())
        retained_indices = [
            index
            for index, position in enumerate(points)
            if position in simplified_rings[key]
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(ring) - 1)
        max_points = max(4, 2 * reference_point_count(ring, compute_tolerance(ring)))
        assert min(4, len(ring)) <= len(retained_indices) <= max_points
        assert is_within_tolerance(ring, retained_indices)


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_simplification_respects_tolerance_and_point_limit(spark, request, tables):
    assert_valid_simplification(
        load(spark, request.getfixturevalue(tables), "district_shapes")
    )


def test_thin_and_degenerate_rings_keep_four_points(spark):
    circle = [[math.cos(step / 500), math.sin(step / 500)] for step in range(3142)]
    sliver = make_zigzag(1.9) + make_zigzag(1.9)[::-1]
    rings = (make_zigzag(0.9), sliver, [[1, 1]] * 9, [[1, 2]], circle[:3], circle)
    assert_valid_simplification(
        make_df(spark, "district_shapes", make_district_rows(*rings))
    )


def test_empty_rings_produce_no_rows(spark):
    assert_valid_simplification(
        make_df(spark, "district_shapes", make_district_rows([], None, [None]))
    )


def test_tolerance_takes_precedence_over_point_limit(spark):
    ring = make_zigzag(1.9)
    assert reference_point_count(ring, compute_tolerance(ring)) == 2
    assert not any(
        is_within_tolerance(ring, [0, *pair, 100])
        for pair in combinations(range(1, 100), 2)
    )
    shapes = make_df(spark, "district_shapes", make_district_rows(ring))
    retained_positions = collect_sorted_rows(simplify_boundaries(shapes), "point_pos")
    assert len(retained_positions) > 4 and is_within_tolerance(
        ring, [position for (position,) in retained_positions]
    )


def test_centroid_is_numerically_stable_and_null_for_zero_area(spark):
    collinear_ring = [
        [100.1 + step * 0.3, 7.7 + step * 0.7] for step in (0, 1, 3, 7, 0)
    ]
    shapes = make_df(
        spark,
        "district_shapes",
        make_district_rows(square(1e6, 1e6, 2**-20), collinear_ring),
    )
    centre = 1e6 + 2**-21
    assert collect_sorted_rows(compute_shape_centroids(shapes)) == [
        (0, 2**-40, centre, centre),
        (1, 0, None, None),
    ]


@pytest.mark.parametrize("strips", [1, 4, 1024])
def test_points_on_borders_and_in_holes(spark, strips):
    diamond = [[10, 0], [12, 2], [10, 4], [8, 2], [10, 0]]
    geometries = [[[square(0, 0, 4), square(1, 1, 2)]], [[square(2, 2)]], [[diamond]]]
    regions = make_df(
        spark, "state_shapes", [(n, *[None] * 4, g) for n, g in enumerate(geometries)]
    )
    expected = {
        (0.5, 0.5): 0,
        (4, 4): 0,
        (1, 2): 0,
        (3, 2.5): 0,
        (2.5, 2.5): 1,
        (1.5, 1.5): None,
        (9, 2): 2,
        (11, 3): 2,
        (7, 2): None,
        (9, 0): None,
        (9, 4): None,
        (2, 1e300): None,
    }
    located = locate_points(
        make_df(spark, "x double, y double", expected), regions, strips
    )
    assert {
        (x, y): n
        for x, y, n in collect_sorted_rows(located, "x", "y", "region.feature_pos")
    } == expected


@pytest.mark.parametrize("crowd", [0, 6])
def test_land_masses_match_sql_with_heavily_shared_vertices(spark, tmp_path, crowd):
    rng = random.Random(crowd)
    duplicate_squares = (
        [square(0, 0)] * 12 + [square(1, 0)] * 3 + [square(2, 1), square(3, 2)]
    )
    triangle_fan = [[[20, 20], [n, 30], [n + 1, 30], [20, 20]] for n in range(15)]
    grid = [[40 + x, y] for x in range(6) for y in range(6)]
    random_triangles = [rng.sample(grid, 3) for _ in range(50)]
    # Many distinct shapes share two vertices, and some touch another shape at a third vertex.
    shared_edge_rings = [[[60, 0], [60, 1], [61, n // 7]] for n in range(35)] + [
        [[61, 2]],
        [[60, 1]],
        [[60, 0]],
    ]
    shapes = make_district_rows(
        *duplicate_squares,
        *triangle_fan,
        *random_triangles,
        *shared_edge_rings,
        square(9, 9)
    )
    data_dir = write_tables(tmp_path, district_shapes=shapes)
    result = land_masses(load(spark, data_dir, "district_shapes"), crowd)
    assert_matches_sql(result, get_reference_sql(land_masses_query), data_dir)
