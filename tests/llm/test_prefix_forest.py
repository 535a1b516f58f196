import math

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull

from hemoline.llm.corpus import read_table
from hemoline.llm.prefix_forest import (
    ForestConfig,
    PrefixForest,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from hemoline.llm.queries import nearest_embeddings_query
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def pairwise_cosine_similarity(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(300, 24)), 10, axis=0)
    vectors += 0.2 * rng.normal(size=vectors.shape)
    candidates = list(
        PrefixForest(vectors, trees=16, seed=0).candidates(vectors[::10], wanted=20)
    )
    assert 20 <= min(map(len, candidates)) and np.mean(list(map(len, candidates))) < 40
    assert (
        np.mean(
            [
                np.isin(np.arange(10) + 10 * n, indices)
                for n, indices in enumerate(candidates)
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize("rows", [1, 2, 40])
def test_small_forest_returns_all_vectors_as_candidates(rows):
    vectors, queries = np.random.default_rng(rows).normal(size=(2, rows, 8))
    actual = PrefixForest(vectors, trees=4, seed=0).candidates(
        np.vstack([queries, -vectors]), 50
    )
    assert [candidates.tolist() for candidates in actual] == [[*range(rows)]] * 2 * rows


def test_recall_on_random_vectors_over_segments_and_blocks(cramped_spark):
    embeddings = np.random.default_rng(1).normal(size=(5000, 64))
    vectors = make_df(cramped_spark, VECTORS_SCHEMA, enumerate(embeddings.tolist()))
    queries = vectors.filter("vec_id % 25 = 0")
    config = ForestConfig(segment_rows=2000, block_queries=100)
    approximate, exact = (
        search(vectors, queries, 5, config)
        for search in (nearest_neighbours, exact_neighbours)
    )
    similarities = pairwise_cosine_similarity(embeddings)
    assert collect_sorted_rows(exact, "query_id", "rank", "vec_id") == [
        (query_id, rank, neighbour_id)
        for query_id in range(0, 5000, 25)
        for rank, neighbour_id in enumerate(np.argsort(-similarities[query_id])[:5], 1)
    ]
    assert 0.9 <= recall(approximate, exact) < 1


def test_breaks_ties_by_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 2.0]),
        *((n, [1e200, 2e200]) for n in range(10, 900)),
        *[(11, [1e200, 2e200]), (11, [1.0, 2.0]), (11, [1.0, 0.0])],
        *[(950, [1.0, 0.0, 0.0]), (951, [3.0, 4.0, 0.0]), (960, [1.0])],
    ]
    vectors = with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    queries = vectors.filter(~col("vec_id").between(11, 899) | isnull("vec_id"))
    assert collect_sorted_rows(nearest_neighbours(vectors, queries, k=3)) == [
        *((10, rank, 10 + rank, pytest.approx(1)) for rank in (1, 2, 3)),
        (950, 1, 951, 0.6),
        (951, 1, 950, 0.6),
    ]
    assert nearest_neighbours(vectors.limit(0), queries).collect() == []
    assert nearest_neighbours(vectors, queries.limit(0)).collect() == []


def test_query_on_sample_data(spark, small_data):
    vec_ids, embeddings = zip(
        *collect_sorted_rows(
            read_table(spark, small_data, "embeddings"), "vec_id", "embedding"
        )
    )
    similarities = pairwise_cosine_similarity(np.array(embeddings))
    actual = nearest_embeddings_query(spark, small_data).collect()
    assert len(actual) == 5 * sum(vec_id % 50 == 0 for vec_id in vec_ids)
    scores = [
        (
            similarities[vec_ids.index(row.query_id)],
            vec_ids.index(row.vec_id),
            row.score,
        )
        for row in actual
    ]
    assert all(
        score == pytest.approx(row[neighbour], abs=1e-14)
        for row, neighbour, score in scores
    )
    assert (
        np.mean([(row > row[neighbour]).sum() < 5 for row, neighbour, _ in scores])
        >= 0.9
    )
