"""Test generic operators against brute force, using low thresholds to trigger large-data paths."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode_outer,
    lit,
    sort_array,
    spark_partition_id,
    split,
    when,
    xxhash64,
)

from hemoline.operators.components import connected_components
from hemoline.operators.joins import expand_copies, join_counted, join_lookup
from hemoline.operators.near_matches import find_near_matches
from hemoline.operators.neighbours import quantile_boundaries, with_lag_lead
from hemoline.operators.ordering import ascending, with_row_numbers
from hemoline.operators.raking import rake
from hemoline.operators.sampling import stratified_sample
from hemoline.operators.summaries import column_profile, histogram, null_counts
from hemoline.runtime.sizing import split_and_rebalance
from tests.support import make_df, collect_sorted_rows


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cramped_spark, how):
    rows = [(key, n) for n, key in enumerate(["hot"] * 40 + ["cold", "unknown", None])]
    facts = make_df(cramped_spark, "key string, n int", rows).repartition(7)
    lookup = make_df(
        cramped_spark, "key string, v int", [("hot", 1), ("cold", None), ("unused", 3)]
    )
    expected = facts.join(lookup, "key", how)
    assert collect_sorted_rows(
        join_lookup(facts, lookup, "key", how=how)
    ) == collect_sorted_rows(expected)


def test_salted_join_distributes_hot_key_across_partitions(cramped_spark):
    facts = cramped_spark.range(16_000, numPartitions=16).select(
        (col("id") * 0).alias("key")
    )
    joined = join_lookup(facts, cramped_spark.range(10).toDF("key"), "key")
    assert max_partition_size(joined) <= 8_000


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_join_counted_matches_unsalted_join_and_distributes_hot_and_null_keys(
    cramped_spark, how
):
    row_id = col("id")
    key = when(row_id % 10 < 5, -1).when(row_id % 10 == 5, row_id % 70).alias("key")
    facts = cramped_spark.range(8_000, numPartitions=16).select(key, "id")
    counts = facts.groupBy("key").count()
    joined = join_counted(facts, counts, "key", "count", how, task_rows=500)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(counts, "key", how)
    )
    by_key = joined.withColumn("task", spark_partition_id()).groupBy("key")
    split_keys = by_key.agg(count_distinct("task").alias("tasks")).filter("tasks > 1")
    assert collect_sorted_rows(split_keys, "key") == (
        [(None,), (-1,)] if how == "left" else [(-1,)]
    )


def test_expand_copies_produces_exact_counts_across_partitions(spark):
    copies = {"a": 0, "b": 1, "c": 10, None: 2001}
    counts = make_df(spark, "key string, copies bigint", copies.items())
    expanded = expand_copies(counts, "copies", chunk=10)
    assert Counter(key for (key,) in expanded.collect()) == {
        "b": 1,
        "c": 10,
        None: 2001,
    }
    assert max_partition_size(expanded) < 1000


def test_split_and_rebalance_distributes_large_file_without_losing_lines(spark):
    def split_lines(files):
        return files.select("file_id", explode_outer(split("content", " ")))

    rows = [(1, "large", "line " * 4000), (2, "small", "a b"), (3, "empty", None)]
    files = make_df(spark, "facility_files", rows)
    rebalanced = split_and_rebalance(files, split_lines, large_bytes=10)
    assert collect_sorted_rows(rebalanced) == collect_sorted_rows(split_lines(files))
    assert max_partition_size(rebalanced) < 1100


def test_row_numbers_are_consecutive_and_ties_span_partitions(cramped_spark):
    value = when(col("id") % 10 < 8, 500).when(col("id") % 10 == 8, col("id"))
    df = cramped_spark.range(4000, numPartitions=16).select(value.alias("value"))
    numbered = with_row_numbers(df, ascending("value"), "place", start=1)
    expected = sorted((row.value for row in df.collect()), key=lambda v: (v is None, v))
    assert collect_sorted_rows(numbered) == list(enumerate(expected, 1))
    assert max_partition_size(numbered) < 2000


@pytest.mark.parametrize("slices", [1, 7, 100])
def test_range_partitioned_lag_lead_matches_single_window(spark, slices):
    rng = random.Random(slices)
    rows = [
        (rng.choice("aaab"), order**9, rng.choice([None, 1, 2]))
        for order in rng.sample(range(-60, 60), 70)
    ]
    df = make_df(spark, "key string, id bigint, value int", rows)
    expected = with_lag_lead(df, ["key"], "id", "value")
    boundaries = quantile_boundaries(df, "id", slices)
    assert collect_sorted_rows(
        with_lag_lead(df, ["key"], "id", "value", boundaries)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("task_edges", [3, 40, 10_000])
def test_connected_components_finds_chain_star_cycle_and_pair(spark, task_edges):
    ids = random.Random(0).sample(range(-(10**12), 10**12), 262)
    chain = ids[:200]
    star = ids[200:250]
    cycle = ids[250:260]
    pair = ids[260:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        pair,
        pair[::-1],
    ]
    edges += zip(cycle, cycle[1:] + cycle[:1])
    labels = connected_components(
        make_df(spark, "a bigint, b bigint", edges), task_edges=task_edges
    )
    actual = labels.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    assert sorted(nodes for _, nodes in actual) == sorted(
        map(sorted, [chain, star, cycle, pair])
    )
    assert all(component in nodes for component, nodes in actual)


@pytest.mark.parametrize("crowd", [2, 64])
def test_find_near_matches_returns_all_pairs_within_edit_distance(spark, crowd):
    rng = random.Random(crowd)
    alphabet = "abé\N{HOSPITAL}"

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(text))
            suffix = text[position + rng.randrange(2) :]
            text = text[:position] + rng.choice([*alphabet, ""]) + suffix
        return text

    entries = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(20), 120] * 2
    }
    entries |= {
        f"ward {number} of the district general hospital" for number in range(100, 125)
    }
    probes = {apply_random_edits(entry) for entry in sorted(entries) * 3}
    expected = [
        (probe, entry, distance)
        for probe, entry in product(probes, entries)
        if abs(len(probe) - len(entry)) <= 2
        and (distance := edit_distance(probe, entry)) <= 2
    ]
    dfs = [
        make_df(spark, "text string", [(text,) for text in side])
        for side in (probes, entries)
    ]
    assert collect_sorted_rows(find_near_matches(*dfs, crowd)) == sorted(expected)


@pytest.mark.parametrize("bucket_bits", [1, 4, 12])
def test_stratified_sample_selects_lowest_hashes_per_stratum(spark, bucket_bits):
    sizes = {1: 1, 2: 10, 3: 11, 4: 500}
    rows = [
        (f"{stratum}-{n}", stratum)
        for stratum, size in sizes.items()
        for n in range(size)
    ]
    df = make_df(spark, "key string, stratum int", rows)
    by_hash = df.orderBy(xxhash64(lit(0), "key")).collect()
    expected = [
        tuple(row)
        for stratum, size in sizes.items()
        for row in [row for row in by_hash if row.stratum == stratum][
            : math.ceil(size / 10)
        ]
    ]
    sample = stratified_sample(df, "key", "stratum", 10, bucket_bits=bucket_bits)
    assert collect_sorted_rows(sample) == sorted(expected)


@pytest.mark.parametrize("shares", [[1, 2, 3, 4], [5, 0, 1, 10**6], [0, 0, 3, 0]])
def test_raking_converges_to_both_margins_from_skewed_seeds(spark, shares):
    seeds = np.array([[1e7, 1, 1, 1], [1, 1e6, 1, 1], [1, 1, 1e5, 1], [3, 1, 2, 1e4]])
    targets = [10, 20, 3000, 1]
    df = make_df(
        spark,
        "row int, target bigint, seed array<double>",
        zip(range(4), targets, seeds),
    )
    fitted = np.array([row.fitted for row in sorted(rake(df, shares).collect())])
    np.testing.assert_allclose(fitted.sum(axis=1), targets, rtol=1e-10)
    np.testing.assert_allclose(
        fitted.sum(axis=0) / 3031, np.divide(shares, sum(shares)), rtol=1e-9
    )
    factors = (fitted / seeds)[:, np.flatnonzero(shares)]
    column_factors = factors / factors[:, :1]
    np.testing.assert_allclose(column_factors, [column_factors[0]] * 4, rtol=1e-9)


def test_histogram_handles_full_int32_range(spark):
    df = make_df(spark, "n int", [(-(2**31),), (0,), (2**31 - 1,)])
    assert collect_sorted_rows(histogram(df, "n", 3), "bin_no", "rows") == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]


def test_profiles_count_nan_as_null(spark):
    df = make_df(spark, "x double, s string", [(math.nan, ""), (None, ""), (2.5, None)])
    assert collect_sorted_rows(null_counts(df)) == [("s", 1), ("x", 2)]
    assert collect_sorted_rows(column_profile(df)) == [
        ("s", 3, 1, 1, "", ""),
        ("x", 3, 2, 1, "2.5", "2.5"),
    ]
