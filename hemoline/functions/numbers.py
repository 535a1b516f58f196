"""Sum, percentage and rounding expressions that follow the reports' conventions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    try_divide,
    try_multiply,
    when,
)


def or_zero(value: Column | str) -> Column:
    """Return ``value``, replacing null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum ``value`` over rows, returning 0 instead of null for empty or all-null input."""
    return or_zero(F.sum(value))


def column_totals(columns: Iterable[str]) -> list[Column]:
    """Return the ``total`` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in columns]


def sum_across_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``columns``, or null if any of them is null."""
    return reduce(operator.add, columns)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return try_divide(try_multiply(numerator, lit(100.0)), denominator)


def format_percent(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Format a percentage to match the published charts, returning null on division by zero.

    The charts divide before multiplying by 100, which affects the last digit near a rounding tie.
    """
    return format_fixed(try_divide(numerator, denominator) * 100, decimals)


def format_fixed(value: Column, decimals: int) -> Column:
    """Format ``value`` to ``decimals`` places, rounding its exact binary value half-even.

    ``round`` and ``bround`` convert to the shortest decimal representation first, so they round
    0.35 (stored as slightly less) to 0.4, whereas Python and C print 0.3.
    """
    pattern = "0." + "0" * decimals if decimals else "0"
    return call_function("format_number", value, lit(pattern))


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale ``value`` so ``low`` maps to 0 and ``high`` to 1, returning 0 if they are equal."""
    return when(value.isNotNull(), or_zero(try_divide(value - low, high - low)))
