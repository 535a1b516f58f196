"""Sums, counts and distributions, all using partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from hemoline.functions.bands import Bands
from hemoline.functions.numbers import or_zero, total, column_totals
from hemoline.functions.records import explode_records, make_struct
from hemoline.operators.series import cumulative_window


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any of ``keys``."""
    return reduce(DataFrame.where, map(isnotnull, keys), df)


def sum_by_key(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` per key, excluding null keys and treating null values as 0."""
    return drop_null_keys(df, *keys).groupBy(*keys).agg(*column_totals(measures))


def count_by_key(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Count rows per key as ``output_col``, excluding null keys."""
    return drop_null_keys(df, key).groupBy(key).agg(count("*").alias(output_col))


def collect_by_key(
    df: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` that hold an array or a struct.

    Spark uses sort-based aggregation for these, comparing an eight-byte prefix of the first key
    where possible. Most hospital names share a prefix, so a leading hash key cuts the runtime by
    about a third.
    """
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )


def conditional_counts(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each named condition in a single pass, returning one row."""
    return df.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )


def crosstab(
    df: DataFrame,
    row_spec: tuple[str, Bands],
    column_spec: tuple[str, Bands],
    weight_col: str,
) -> DataFrame:
    """Sum ``weight_col`` by the bands of two columns, including empty cells.

    Returns one row per ``band`` of ``row_spec`` and one column per label of ``column_spec``.
    """
    (row_field, row_bands), (column_field, column_bands) = row_spec, column_spec
    banded = df.select(
        row_bands.label(col(row_field)).alias("band"), column_field, weight_col
    )
    all_bands = listed(df, "band", row_bands.labels)
    cells = [
        total(when(condition, col(weight_col))).alias(label)
        for label, condition in column_bands.conditions(col(column_field)).items()
    ]
    padded = drop_null_keys(banded, "band").unionByName(
        all_bands, allowMissingColumns=True
    )
    return padded.groupBy("band").agg(*cells)


def listed(df: DataFrame, output_col: str, values: Sequence) -> DataFrame:
    """Create a DataFrame of ``values`` in the session of ``df``, for adding rows for empty groups."""
    one_row = df.sparkSession.range(1, numPartitions=1)
    return one_row.select(explode(lit(list(values))).alias(output_col))


def histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Compute an equal-width histogram, from min to max, of an integer column of limited range.

    Bins are left-closed, and the last also includes its upper edge. A constant column gets a range
    of width 1 around its value. Binning uses integer arithmetic to avoid rounding errors at edges.
    """
    value = col(column).cast("bigint")
    low = col("low")
    high = col("high")
    global_window = Window.partitionBy()
    value_counts = count_by_key(df, column, "rows").withColumns(
        {
            "low": F.min(value).over(global_window),
            "high": F.max(value).over(global_window),
        }
    )
    bin_index = least(
        call_function("div", (value - low) * num_bins, high - low), lit(num_bins - 1)
    )
    assigned_bin = when(high == low, num_bins // 2).otherwise(bin_index)
    bin_no = col("bin_no")
    start = when(high == low, low - 0.5).otherwise(low)
    total_width = greatest(high - low, lit(1))
    return (
        value_counts.withColumn("bin_no", explode(sequence(lit(0), lit(num_bins - 1))))
        .groupBy("bin_no", "low", "high")
        .agg(total(when(bin_no == assigned_bin, col("rows"))).alias("rows"))
        .select(
            "bin_no",
            (start + bin_no * total_width / num_bins).alias("lower_edge"),
            (start + (bin_no + 1) * total_width / num_bins).alias("upper_edge"),
            "rows",
        )
    )


def distribution(df: DataFrame, key: str, column: str) -> DataFrame:
    """Compute value counts (``rows``), cumulative counts (``up_to``) and ``all_rows`` per key.

    Intended for low-cardinality values, such as ages and day counts. Exact quantiles can then be
    computed without sorting the input rows.
    """
    value_counts = df.groupBy(key, column).agg(count("*").alias("rows"))
    return value_counts.withColumns(
        {
            "up_to": F.sum("rows").over(cumulative_window(column, key)),
            "all_rows": F.sum("rows").over(Window.partitionBy(key)),
        }
    )


def quantile(column: str, percentile: int) -> Column:
    """Aggregate a ``distribution`` to the nearest-rank ``percentile`` of ``column``."""
    return F.min(when(col("up_to") * 100 >= col("all_rows") * percentile, col(column)))


def null_counts(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    counts = df.agg(
        *(count_if(_is_missing(df, name)).alias(name) for name in df.columns)
    )
    return counts.unpivot([], df.columns, "column_name", "null_count")


def column_profile(df: DataFrame) -> DataFrame:
    """Compute the row count, null count, exact distinct count, min and max of each column.

    Each column is scanned separately, which in a columnar format reads no more than one full scan.
    """

    def profile_column(name: str) -> DataFrame:
        value = when(~_is_missing(df, name), col(name)).alias("value")
        return (
            df.groupBy(value)
            .count()
            .agg(
                lit(name).alias("column_name"),
                total("count").alias("total_rows"),
                total(when(isnull("value"), col("count"))).alias("null_count"),
                count("value").alias("distinct_count"),
                F.min("value").cast("string").alias("min_value"),
                F.max("value").cast("string").alias("max_value"),
            )
        )

    return reduce(DataFrame.unionByName, map(profile_column, df.columns))


def compute_measure_stats(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the null count, min, max and sum of each measure in a single pass."""
    stats = (
        make_struct(
            measure=name,
            null_count=count("*") - count(name),
            min_value=F.min(name),
            max_value=F.max(name),
            total=or_zero(F.sum(name)),
        ).alias(name)
        for name in measures
    )
    return df.agg(*stats).select(explode_records(map(col, measures)))


def _is_missing(df: DataFrame, column: str) -> Column:
    is_float = dict(df.dtypes)[column] in ("float", "double")
    return isnull(column) | isnan(column) if is_float else isnull(column)
