"""Expressions for binning values into labelled bands and groups."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)


def map_to_group(value: Column, groups: Mapping[str, Sequence], default: str) -> Column:
    """Map ``value`` to its group name, or to ``default`` if it is unmatched or null."""
    return first_match(
        ((value.isin(*members), name) for name, members in groups.items()), default
    )


@dataclass(frozen=True)
class Bands:
    """Contiguous half-open intervals between ``edges``, inclusive on the ``closed`` side."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    closed: Literal["left", "right"] = "left"

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("bands need exactly one more edge than labels")
        if any(lower >= upper for lower, upper in pairwise(self.edges)):
            raise ValueError("band edges must rise")
        if self.closed not in ("left", "right"):
            raise ValueError("bands are closed on the 'left' or on the 'right'")

    def conditions(self, value: Column) -> dict[str, Column]:
        """Map each label to a predicate that checks whether ``value`` is in that band."""
        predicates = {}
        for label, (lower, upper) in zip(self.labels, pairwise(self.edges)):
            in_band = value >= lower if self.closed == "left" else value > lower
            if upper != math.inf:
                in_band &= value < upper if self.closed == "left" else value <= upper
            predicates[label] = in_band
        return predicates

    def label(self, value: Column) -> Column:
        """Return the label of the band containing ``value``, or null if it is out of range."""
        return first_match(
            (in_band, label) for label, in_band in self.conditions(value).items()
        )

    def position(self, value: Column) -> Column:
        """Return the zero-based band index, which is cheaper to group by than the label."""
        return first_match(
            zip(self.conditions(value).values(), range(len(self.labels)))
        )

    def label_at(self, position: Column | str) -> Column:
        """Return the label of the band at ``position``."""
        return get(lit(list(self.labels)), position)

    def relabel(self, *labels: str) -> Bands:
        """Return a copy with the same intervals and new labels."""
        return replace(self, labels=labels)
