"""Global sorting and row numbering without moving all rows to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    format_string,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from hemoline.runtime.sizing import estimate_num_partitions
from hemoline.runtime.workspace import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last (Spark defaults to nulls first)."""
    return [asc_nulls_last(name) for name in columns]


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    start: int = 0,
    stretch: str | None = None,
) -> DataFrame:
    """Add consecutive global row numbers from ``start``, ordered by ``order_by``.

    Each range partition numbers its own rows and adds the sizes of the preceding partitions. The
    input partition ID breaks ties, so that heavily duplicated rows spread over several partitions.
    Range boundaries are sampled, so the partitions are materialized before they are counted.

    Rows are returned in blocks of consecutive numbers, each within one task. ``stretch`` names an
    optional column of ascending block IDs, so the rows can be written sorted without a shuffle.
    """
    partitioned = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(estimate_num_partitions(df), *order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, monotonically_increasing_id().alias("_id"))
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(partitioned.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(i, 0) for i in range(max(sizes, default=0)))
    offsets = json.dumps(list(accumulate(ordered_sizes, initial=start)))
    offset = get(from_json(lit(offsets), "array<bigint>"), partition_id)
    columns = [(offset + col("_id") % 2**_ROW_BITS).alias(output_col), *df.columns]
    if stretch:
        block_id = format_string(
            "%08d-%012d", partition_id, "_metadata.file_block_start"
        )
        columns.append(block_id.alias(stretch))
    return partitioned.select(*columns)


def head(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ``ascending`` order of ``keys``, with a 0-based ``row_pos``."""
    return _number_small_table(df.orderBy(*ascending(*keys)).limit(n), keys)


def tail(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the last ``n`` rows in ``ascending`` order of ``keys``, with a 0-based ``row_pos``."""
    return _number_small_table(df.orderBy(*map(desc_nulls_first, keys)).limit(n), keys)


def _number_small_table(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    position = row_number().over(Window.orderBy(*ascending(*keys))) - 1
    return df.select(position.alias("row_pos"), "*")
