"""Time windows relative to the dates in the data, and series with one row per calendar period."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    date_sub,
    explode,
    get,
    greatest,
    lag,
    lead,
    posexplode,
    sequence,
    trunc,
    when,
)

from hemoline.functions.dates import month_end, months_since_epoch


def latest_value(df: DataFrame, column: str) -> Column:
    """Return the maximum of ``column`` as a scalar subquery that supports filter pushdown."""
    return df.agg(F.max(column)).scalar()


def earliest_value(df: DataFrame, column: str) -> Column:
    """Return the minimum of ``column`` as a scalar subquery."""
    return df.agg(F.min(column)).scalar()


def filter_latest_date(df: DataFrame, date_col: str) -> DataFrame:
    """Return all rows on the latest date."""
    return df.filter(col(date_col) == latest_value(df, date_col))


def trailing_days_start(df: DataFrame, date_col: str, days: int) -> Column:
    """Return the latest date minus ``days`` as a scalar subquery.

    Derive other dates from this one instead of also calling ``latest_value``: Spark would merge the
    two subqueries, and a filter on a merged subquery is not pushed down to the scan.
    """
    return df.agg(date_sub(F.max(date_col), days)).scalar()


def trailing_days(df: DataFrame, date_col: str, days: int) -> DataFrame:
    """Return the rows within ``days`` of the latest date, a window of ``days`` + 1 dates."""
    return df.filter(col(date_col) >= trailing_days_start(df, date_col, days))


def trailing_months_start(df: DataFrame, date_col: str, months: int) -> Column:
    """Return the first day of the last ``months`` calendar months, or the earliest date if later."""
    start = add_months(trunc(F.max(date_col), "month"), 1 - months)
    return df.agg(greatest(start, F.min(date_col))).scalar()


def cumulative_window(order_col: Column | str, *keys: str) -> WindowSpec:
    """Return a window up to the current row. Intended for one row per calendar period."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def fill_gaps(
    df: DataFrame,
    index_col: str,
    keys: Sequence[str] = (),
    fill: Any = None,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Insert the missing periods into series that have one row per ``keys`` and ``index_col``.

    The index is a date, a year or a month number. Each series spans its own minimum to maximum
    index, or ``first`` to ``last`` if given. Value columns of inserted rows are set to ``fill``.
    """
    index = col(index_col)
    window = Window.partitionBy(*keys).orderBy(index_col)
    start = index
    if first is not None:
        start = when(lag(index).over(window).isNull(), first).otherwise(index)
    stop = coalesce(lead(index).over(window) - 1, index if last is None else last)
    value_cols = [name for name in df.columns if name != index_col and name not in keys]
    return (
        df.withColumns({"_start": start, "_stop": stop})
        .withColumn("_step", explode(sequence("_start", "_stop")))
        .select(
            *keys,
            col("_step").alias(index_col),
            *(
                when(df[index_col] == col("_step"), col(name))
                .otherwise(fill)
                .alias(name)
                for name in value_cols
            ),
        )
    )


def monthly_means(
    daily_df: DataFrame, date_col: str, since: Column | None = None
) -> DataFrame:
    """Resample a table with one row per date to monthly means, with no gaps in ``month_end``.

    Means cover only the dates present, and are null for months without data. The series starts at
    the month of the earliest date, or of ``since`` if given.
    """
    means = (avg(name).alias(name) for name in daily_df.columns if name != date_col)
    by_month = daily_df.groupBy(months_since_epoch(date_col).alias("month")).agg(*means)
    series = fill_gaps(
        by_month, "month", first=None if since is None else months_since_epoch(since)
    )
    return series.select(month_end("month").alias("month_end"), "*").drop("month")


def explode_with_neighbours(df: DataFrame, array_col: str, value_col: str) -> DataFrame:
    """Explode ``array_col`` into ``value_col``, with a 0-based ``step`` and both adjacent elements."""
    index = col("step")
    return df.select("*", posexplode(array_col).alias("step", value_col)).withColumns(
        {"previous": get(array_col, index - 1), "following": get(array_col, index + 1)}
    )
