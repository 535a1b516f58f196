"""Expressions over sorted arrays of distinct days, months or years per donor or hospital.

Array size is bounded by the date range rather than the row count. Partial aggregation
deduplicates each task's rows before the shuffle, so even a skewed key with a third of all rows
yields only a few thousand elements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    collect_set,
    datediff,
    get,
    greatest,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)


def collect_sorted_periods(period: Column | str) -> Column:
    """Collect the distinct values of a day, month or year column into a sorted array."""
    return sort_array(collect_set(period))


def longest_gap(dates: Column) -> Column:
    """Return the largest gap in days between adjacent dates, or null for fewer than two dates."""
    return array_max(
        transform(dates, lambda date, i: datediff(date, get(dates, i - 1)))
    )


def longest_run(numbers: Column) -> Column:
    """Return the length of the longest run of consecutive integers."""

    def update_run(acc: Column, number: Column) -> Column:
        length = when(number == acc["last"] + 1, acc["length"] + 1).otherwise(1)
        max_length = greatest(acc["best"], length)
        return struct(
            number.alias("last"), length.alias("length"), max_length.alias("best")
        )

    zero = lit(0)
    initial = struct(zero.alias("last"), zero.alias("length"), zero.alias("best"))
    return aggregate(numbers, initial, update_run, lambda acc: acc["best"])


def count_spaced_days(dates: Column, min_gap_days: int) -> Column:
    """Greedily select and count dates that are at least ``min_gap_days`` apart.

    Returns a struct of the count (``taken``) and the last selected date (``last``).
    """

    def update_count(acc: Column, date: Column) -> Column:
        updated = struct((acc["taken"] + 1).alias("taken"), date.alias("last"))
        return when(datediff(date, acc["last"]) < min_gap_days, acc).otherwise(updated)

    initial = struct(lit(0).alias("taken"), lit(None).cast("date").alias("last"))
    return aggregate(dates, initial, update_count)


def run_starts(dates: Column, max_gap_days: int) -> Column:
    """Return the start index of each run, splitting ``dates`` at gaps over ``max_gap_days``."""

    def get_start_index(date: Column, i: Column) -> Column:
        return when((i == 0) | (datediff(date, get(dates, i - 1)) > max_gap_days), i)

    return array_compact(transform(dates, get_start_index))


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, averaging the middle two if its length is even."""
    size = F.size(values)
    lower = get(values, shiftright(size - 1, 1))
    upper = get(values, shiftright(size, 1))
    return lower / 2 + upper / 2
