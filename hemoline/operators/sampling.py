"""Deterministic sampling with exact sample sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    isnotnull,
    isnull,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from hemoline.operators.joins import join_lookup
from hemoline.operators.summaries import distribution
from hemoline.runtime.workspace import materialize


def stratified_sample(
    df: DataFrame,
    key: str,
    stratum: str,
    one_in_n: int,
    seed: int = 0,
    bucket_bits: int = 12,
) -> DataFrame:
    """Sample exactly ``ceil(count / one_in_n)`` rows per stratum. ``key`` must be unique.

    The rows with the lowest hashes are selected, so for a given seed the sample depends only on the
    keys. To avoid sorting a whole stratum, rows are bucketed by the hash's leading bits. The bucket
    counts show which buckets are fully included or excluded, and only the boundary bucket is ranked.
    """
    hashed = df.withColumn("_hash", xxhash64(lit(seed), key)).withColumn(
        "_bucket", shiftright("_hash", 64 - bucket_bits)
    )
    quota = call_function("div", col("all_rows") + one_in_n - 1, lit(one_in_n))
    remaining = quota - (col("up_to") - col("rows"))
    selected_buckets = (
        distribution(hashed, stratum, "_bucket")
        .filter(remaining > 0)
        .select(
            stratum,
            "_bucket",
            when(remaining < col("rows"), remaining).alias("_places"),
        )
    )
    candidates = join_lookup(hashed, materialize(selected_buckets), stratum, "_bucket")
    rank = row_number().over(
        Window.partitionBy(stratum, "_bucket").orderBy("_hash", key)
    )
    boundary_rows = candidates.filter(isnotnull("_places")).withColumn("_rank", rank)
    boundary_sample = boundary_rows.filter(col("_rank") <= col("_places")).select(
        *df.columns
    )
    return (
        candidates.filter(isnull("_places"))
        .select(*df.columns)
        .unionByName(boundary_sample)
    )
