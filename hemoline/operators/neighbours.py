"""Row numbers, lag and lead over window partitions that may be too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    when,
)

from hemoline.operators.series import cumulative_window


def quantile_boundaries(df: DataFrame, order_col: str, num_slices: int) -> list[float]:
    """Return values of the numeric ``order_col`` that split ``df`` into roughly equal slices."""
    probabilities = lit(np.linspace(0, 1, num_slices, endpoint=False))
    quantiles = percentile_approx(
        col(order_col).cast("double"), probabilities, 4 * num_slices
    )
    return sorted(set(df.agg(quantiles).first()[0] or [0.0]))


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    boundaries: Sequence[float] = (),
) -> DataFrame:
    """Add a 1-based ``position`` and the ``previous`` and ``following`` values of ``value_col``.

    ``order_col`` must be numeric and unique within a group. If ascending ``boundaries`` are given,
    groups are split at those values and each slice is windowed independently. A second window,
    over one row per slice, then supplies the row offsets and the values from adjacent slices.
    """
    if not boundaries:
        window = Window.partitionBy(*keys).orderBy(order_col)
        return df.withColumns(
            {
                "position": row_number().over(window),
                "previous": lag(value_col).over(window),
                "following": lead(value_col).over(window),
            }
        )

    slice_key = [*keys, "_slice"]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=order_col,
        outputCol="_slice",
    )
    sliced = bucketizer.transform(df).withColumn("_slice", col("_slice").cast("int"))
    slice_stats = sliced.groupBy(*slice_key).agg(
        count("*").alias("_size"),
        min_by(value_col, order_col).alias("_first"),
        max_by(value_col, order_col).alias("_last"),
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_context = slice_stats.select(
        *slice_key,
        "_size",
        (F.sum("_size").over(cumulative_window("_slice", *keys)) - col("_size")).alias(
            "_offset"
        ),
        lag("_last").over(slice_window).alias("_before"),
        lead("_first").over(slice_window).alias("_after"),
    )
    position = col("position")
    is_first = position == 1
    is_last = position == col("_size")
    return (
        with_lag_lead(sliced, slice_key, order_col, value_col)
        .join(slice_context, slice_key)
        .select(
            *df.columns,
            (position + col("_offset")).alias("position"),
            when(is_first, col("_before")).otherwise(col("previous")).alias("previous"),
            when(is_last, col("_after")).otherwise(col("following")).alias("following"),
        )
    )
