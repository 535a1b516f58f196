"""Geometry metrics, point-in-polygon lookup, adjacency grouping and simplification for maps."""
