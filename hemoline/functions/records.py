"""Helpers for building structs and exploding them into rows."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def make_struct(**fields: Any) -> Column:
    """Build a struct from named columns and literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Column]) -> Column:
    """Explode ``records`` into one row per struct, with its fields as columns."""
    return inline(array(*records))


def pushdown_barrier(**fields: Column) -> Column:
    """Project ``fields`` through a generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression, which repeats
    an expensive parse for every reference. Filters on generator output are never pushed down.
    """
    return explode_records([make_struct(**fields)])
