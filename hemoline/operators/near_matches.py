"""Fuzzy join of strings within an edit distance of two, without a cross join.

Split an entry into six pieces. Two edits affect at most two of them, so for some choice of two
pieces to mask, the other four appear unchanged in any matching string. Those four form a join key.
An entry has 15 such keys regardless of its length. A probe has 195, as the masked pieces may have
changed length.

Strings that differ in only one region still share a key. Such hot keys are not joined directly:
their strings can only differ inside the masked pieces, so those pieces are split and masked again.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    from_json,
    length,
    levenshtein,
    lit,
    xxhash64,
)

from hemoline.runtime.sizing import estimate_num_partitions
from hemoline.runtime.workspace import materialize

MAX_EDITS = 2

_NUM_PIECES = 6
_LENGTH_DELTAS = [
    deltas
    for deltas in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if sum(map(abs, deltas)) <= MAX_EDITS
]


def find_near_matches(
    probes: DataFrame, entries: DataFrame, hot_key_threshold: int = 64
) -> DataFrame:
    """Return all ``probe`` and ``entry`` pairs with a Levenshtein ``distance`` of at most two.

    Both inputs must have distinct values in a ``text`` column. Keys shared by more than
    ``hot_key_threshold`` entries are refined further, which affects performance but not the result.
    """
    initial_columns = {"key": lit(0).cast("bigint"), "rest": col("text")}
    probes = probes.withColumns(initial_columns)
    entries = entries.withColumns(initial_columns)
    matches = []
    while True:
        probes = _mask_piece_pairs(probes, _LENGTH_DELTAS)
        entries = _mask_piece_pairs(entries, [(0, 0)])
        refinable = entries.filter(length("rest") > MAX_EDITS)
        hot_keys = (
            refinable.groupBy("key")
            .count()
            .filter(col("count") > hot_key_threshold)
            .select("key")
        )
        if hot_keys.isEmpty():
            matches.append(_verify_candidates(probes, entries))
            return reduce(DataFrame.unionByName, matches).distinct()
        hot_keys = materialize(hot_keys)
        matches.append(
            _verify_candidates(probes, entries.join(hot_keys, "key", "left_anti"))
        )
        probes = materialize(probes.join(hot_keys, "key", "left_semi").distinct())
        entries = materialize(entries.join(probes.select("key"), "key", "left_semi"))


def _mask_piece_pairs(df: DataFrame, length_deltas: list[tuple[int, int]]) -> DataFrame:
    """Mask each pair of pieces in ``rest``: hash the others into ``key``, keep the pair as ``rest``."""
    masks = [
        [*pieces, *deltas]
        for pieces in combinations(range(_NUM_PIECES), 2)
        for deltas in length_deltas
    ]
    first, second, first_delta, second_delta = (col("mask")[i] for i in range(4))
    entry_length = col("length") - first_delta - second_delta

    def piece_offset(piece_index: Column) -> Column:
        return floor(piece_index * entry_length / _NUM_PIECES).cast("int")

    boundaries = [
        lit(0),
        piece_offset(first),
        piece_offset(first + 1) + first_delta,
        piece_offset(second) + first_delta,
        piece_offset(second + 1) + first_delta + second_delta,
        col("length"),
    ]
    prefix, first_piece, middle, second_piece, suffix = (
        col("rest").substr(start + 1, end - start)
        for start, end in zip(boundaries, boundaries[1:])
    )
    return (
        df.repartition(estimate_num_partitions(df))
        .withColumn("length", length("rest"))
        .withColumn("mask", explode(from_json(lit(str(masks)), "array<array<int>>")))
        .filter(
            (entry_length >= 0)
            & (boundaries[1] <= boundaries[2])
            & (boundaries[3] <= boundaries[4])
        )
        .select(
            "text",
            xxhash64("key", entry_length, first, second, prefix, middle, suffix).alias(
                "key"
            ),
            concat(first_piece, second_piece).alias("rest"),
        )
    )


def _verify_candidates(probes: DataFrame, entries: DataFrame) -> DataFrame:
    candidates = probes.select("key", col("text").alias("probe")).join(
        # Prevent a broadcast join: the size estimate ignores that each entry has many keys.
        entries.select("key", col("text").alias("entry")).hint("merge"),
        "key",
    )
    distance = levenshtein("probe", "entry", MAX_EDITS)
    return candidates.select("probe", "entry", distance.alias("distance")).filter(
        col("distance") >= 0
    )
