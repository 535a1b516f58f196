"""Skew-resistant joins between a large fact table and a lookup table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from hemoline.runtime.sizing import fits_broadcast, get_shuffle_partitions, task_salt
from hemoline.runtime.workspace import materialize

_SALT = "_salt"


def join_lookup(
    facts: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner", salts: int = 16
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with one or a few rows per key (inner, left, semi or anti).

    A lookup within the broadcast threshold is broadcast. A larger one is replicated ``salts``
    times for a salted join, which spreads each key of ``facts`` over that many tasks and leaves a
    plain shuffle on both sides for adaptive query execution (AQE) to split further.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return _salted_join(
        facts, lit(salts), _replicate_per_salt(lookup, lit(salts)), keys, how
    )


def join_counted(
    facts: DataFrame,
    summary: DataFrame,
    key: str,
    count_col: str,
    how: str = "inner",
    task_rows: int = 50_000,
    task_keys: int = 500_000,
    all_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to their per-key ``summary``, whose ``count_col`` holds each key's row count.

    The summary is too large to replicate in full, so only hot keys (more than ``task_rows`` rows)
    are salted, and those are spread over all partitions. If the summary covers only a subset of
    the keys, pass the full summary as ``all_counts`` so that omitted hot keys are salted too.

    A shuffle hash join with the summary as the build side avoids sorting the facts. The partition
    count limits each hash table to roughly ``task_keys`` keys. The summary is read more than once,
    so it should be materialized.
    """
    if fits_broadcast(summary):
        return facts.join(broadcast(summary), key, how)
    num_partitions = max(
        get_shuffle_partitions(facts), math.ceil(summary.count() / task_keys)
    )
    salts = when(col(count_col) > task_rows, num_partitions).otherwise(1)
    counts = summary if all_counts is None else all_counts
    hot_keys = materialize(
        counts.select(key, salts.alias("_salts")).filter(col("_salts") > 1)
    )
    with_salts = join_lookup(facts, hot_keys, key, how="left")
    # Null keys never match, so they can safely be spread over all partitions too.
    fact_salts = coalesce("_salts", when(isnull(key), num_partitions), lit(1))
    replicated = _replicate_per_salt(summary, salts)
    if num_partitions > get_shuffle_partitions(facts):
        # Spark shuffles the facts to match this partition count.
        replicated = replicated.repartition(num_partitions, key, _SALT)
    return _salted_join(
        with_salts, fact_salts, replicated.hint("shuffle_hash"), [key], how
    ).drop("_salts")


def _replicate_per_salt(lookup: DataFrame, salts: Column) -> DataFrame:
    return lookup.withColumn(_SALT, explode(sequence(lit(0), salts - 1)))


def _salted_join(
    facts: DataFrame,
    fact_salts: Column,
    replicated: DataFrame,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    salted = facts.withColumn(_SALT, task_salt(fact_salts))
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def drop_existing_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in ``existing_df``.

    The overlap is expected to be small, so computing it from keys alone avoids shuffling full rows.
    """
    common_keys = (
        df.select(key).distinct().join(existing_df.select(key).distinct(), key)
    )
    return join_lookup(df, materialize(common_keys), key, how="left_anti").select(
        *df.columns
    )


def prefilter(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Semi-join ``facts`` to the ``lookup`` keys if they can be broadcast; otherwise do nothing."""
    keys = lookup.select(key)
    return (
        facts.join(broadcast(keys), key, "left_semi") if fits_broadcast(keys) else facts
    )


def expand_copies(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, reversing a group-by count.

    Large counts are split into chunks and repartitioned across all tasks before being exploded.
    """
    starts = sequence(lit(0), col(count_col) - 1, lit(chunk))
    chunks = df.filter(col(count_col) > 0).withColumn("_start", explode(starts))
    size = least(col(count_col) - col("_start"), lit(chunk)).cast("int")
    return (
        chunks.repartition(get_shuffle_partitions(df), *chunks.columns)
        .withColumn("_copy", explode(array_repeat(lit(True), size)))
        .drop(count_col, "_start", "_copy")
    )
