"""DataFrame size estimation and partition balancing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length, spark_partition_id

_MIN_TASK_BYTES = 2**12
_MAX_TASK_BYTES = 2**26


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is based on its input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Request this number explicitly when cost depends on row count rather than bytes. Otherwise,
    adaptive execution coalesces partitions by compressed size, which can put heavily duplicated
    rows back into a single task.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate a partition count for ``df`` from the size of its source tables.

    Uses ``get_shuffle_partitions`` unless partitions would be over 64 MiB or under 4 KiB.
    """
    source_bytes = _estimate_source_bytes(df)
    return max(
        min(get_shuffle_partitions(df), source_bytes // _MIN_TASK_BYTES),
        source_bytes // _MAX_TASK_BYTES,
        2,
    )


def split_and_rebalance(
    files: DataFrame,
    split_fn: Callable[[DataFrame], DataFrame],
    large_bytes: int = 2**22,
) -> DataFrame:
    """Split ``files`` into lines or features with ``split_fn``, and rebalance them for parsing.

    Only records from files whose ``content`` exceeds ``large_bytes`` are repartitioned. If the
    whole input is smaller than ``large_bytes``, all records are repartitioned instead.
    """
    if estimate_bytes(files) < large_bytes:
        return split_fn(files).repartition(
            files.sparkSession.sparkContext.defaultParallelism
        )
    is_large = coalesce(octet_length("content") > large_bytes, lit(False))
    repartitioned = split_fn(files.filter(is_large)).repartition(
        get_shuffle_partitions(files)
    )
    return split_fn(files.filter(~is_large)).union(repartitioned)


def task_salt(num_buckets: Column | int = 64) -> Column:
    """Return a salt column: the row's partition ID modulo ``num_buckets``.

    Use it as an extra key to split a hot key. It separates even identical rows and, unlike a
    random salt, is stable across task retries.
    """
    return spark_partition_id() % num_buckets


def _estimate_source_bytes(df: DataFrame) -> int:
    """Sum the source sizes, since Spark estimates a join's size as the product of its inputs."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    unknown_size = df.sparkSession._jconf.defaultSizeInBytes()
    return sum(
        size if size < unknown_size else get_shuffle_partitions(df) * _MAX_TASK_BYTES
        for size in sizes
    )
