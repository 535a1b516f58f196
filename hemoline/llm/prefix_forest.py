"""Approximate cosine nearest neighbours using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted array of hashes with one bit per random hyperplane. A query descends to its
longest matching prefix in every tree, then ascends all trees synchronously, one bit at a time,
until it has enough candidates. Only those candidates are scored.

Vectors are hash-partitioned by id into equally sized segments, each with its own forest, so
duplicate vectors do not cause skew. Every block of queries is searched against every segment.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from hemoline.llm import arrays

_HASH_BITS = 32
_BATCH_ROWS = 256
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes a segment's vectors and a block of queries, and yields candidate row indices per query.
_CandidateGenerator = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest index and search settings.

    A query scores the ``candidate_share`` fraction of each segment, and at least ``min_candidates``
    rows. The defaults give recall above 0.9 even for unstructured vectors, the worst case.
    Clustered embeddings need a far smaller fraction; use ``recall`` to tune it.
    """

    trees: int = 256
    candidate_share: float = 0.35
    min_candidates: int = 300
    segment_rows: int = 8192
    block_queries: int = 8192
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    shape: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest ``vectors``: ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is cosine
    similarity in double precision, with ties broken by the smaller id. A query never matches its
    own id, and returns all candidates if there are fewer than ``k``.

    Rows with a null id are excluded, as are vectors that are null, empty or zero or have a null or
    non-finite component. Only vectors of the same dimension are compared. A duplicate id counts
    once, with its best score. If either input is empty, the result is empty.
    """

    def generate_candidates(
        segment: np.ndarray, query_block: np.ndarray
    ) -> Iterator[np.ndarray]:
        wanted = max(
            math.ceil(shape.candidate_share * len(segment)), shape.min_candidates, k + 1
        )
        return PrefixForest(segment, shape.trees, shape.seed).candidates(
            query_block, wanted
        )

    return _find_top_k_matches(vectors, queries, k, shape, generate_candidates)


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    shape: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Compute ``nearest_neighbours`` by brute force, to measure ``recall`` on a query sample."""
    return _find_top_k_matches(
        vectors, queries, k, shape, lambda segment, _: repeat(np.arange(len(segment)))
    )


def _find_top_k_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shape: ForestConfig,
    generate_candidates: _CandidateGenerator,
) -> DataFrame:
    num_segments = max(math.ceil(vectors.count() / shape.segment_rows), 1)
    num_blocks = max(math.ceil(queries.count() / shape.block_queries), 1)
    bucketed_vectors = _filter_valid_vectors(vectors).select(
        "*",
        _hash_bucket(num_segments, "segment"),
        _explode_buckets(num_blocks, "block"),
    )
    bucketed_queries = _filter_valid_vectors(queries).select(
        "*",
        _explode_buckets(num_segments, "segment"),
        _hash_bucket(num_blocks, "block"),
    )
    group_keys = ["dimensions", "segment", "block"]
    matches = (
        bucketed_vectors.groupBy(group_keys)
        .cogroup(bucketed_queries.groupBy(group_keys))
        .applyInArrow(
            lambda segment, query_block: _search_segment(
                segment, query_block, k, generate_candidates
            ),
            "query_id long, vec_id long, score double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def recall(approx_matches: DataFrame, exact_matches: DataFrame) -> float:
    """Return the fraction of ``exact_matches`` in ``approx_matches``, or 1 if none are expected."""
    hits = approx_matches.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = exact_matches.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


class PrefixForest:
    """LSH forest for one segment, stored as one sorted array of packed (tree index, hash) keys."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        dimensions = vectors.shape[1]
        shape = (trees, max(dimensions, _HASH_BITS), _HASH_BITS)
        # Orthogonal hyperplanes make each additional hash bit more informative.
        planes = np.linalg.qr(
            np.random.default_rng(seed).standard_normal(shape, np.float32)
        ).Q
        self._planes = np.hstack(planes[:, :dimensions])
        self._size = len(vectors)
        keys = np.concatenate(list(self._key_batches(vectors))).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._rows = order // trees

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """Yield at least ``wanted`` row indices per query, selected by longest common prefix."""
        for batch in self._key_batches(queries):
            # Transpose to one row per tree so all lookups in a tree run while it is in CPU cache.
            keys = batch.T.copy()
            yield from map(
                np.flatnonzero, self._ascend(keys, *self._descend(keys), wanted)
            )

    def _key_batches(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(vectors), _BATCH_ROWS):
            sign_bits = (
                vectors[start : start + _BATCH_ROWS].astype(np.float32) @ self._planes
                > 0
            )
            hashes = np.packbits(sign_bits, axis=1).view(">u4")
            yield np.arange(hashes.shape[1]) << _HASH_BITS | hashes

    def _descend(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's insertion position and longest common prefix length.

        The longest match is always adjacent to the insertion position.
        """
        positions = np.searchsorted(self._keys, keys)
        differing_bits = (
            self._keys.take(positions - offset, mode="clip") ^ keys for offset in (0, 1)
        )
        return positions, _HASH_BITS - np.frexp(np.minimum(*differing_bits))[1].astype(
            np.int64
        )

    def _ascend(
        self,
        keys: np.ndarray,
        positions: np.ndarray,
        prefix_lengths: np.ndarray,
        wanted: int,
    ) -> np.ndarray:
        candidate_mask = np.zeros((keys.shape[1], self._size), bool)
        is_active = np.ones(len(candidate_mask), bool)
        lower_bounds = positions
        upper_bounds = positions.copy()
        for depth in range(prefix_lengths.max(), -1, -1):
            indices = _, query_indices = np.nonzero(
                is_active & (prefix_lengths >= depth)
            )
            subtree_width = 1 << (_HASH_BITS - depth)
            prefixes = keys[indices] // subtree_width * subtree_width
            low, high = np.searchsorted(
                self._keys, [prefixes, prefixes + subtree_width]
            )
            for start, count in (
                (low, lower_bounds[indices] - low),
                (upper_bounds[indices], high - upper_bounds[indices]),
            ):
                candidate_mask[
                    np.repeat(query_indices, count),
                    self._rows[arrays.concat_ranges(start, count)],
                ] = True
            lower_bounds[indices], upper_bounds[indices] = low, high
            is_active = np.count_nonzero(candidate_mask, axis=1) < wanted
            if not is_active.any():
                break
        return candidate_mask


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    return (
        vectors.filter(
            isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
        )
        .select(
            col("vec_id").cast("long"),
            "embedding",
            size("embedding").alias("dimensions"),
        )
        .distinct()
    )


def _hash_bucket(num_buckets: int, name: str) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int").alias(name)


def _explode_buckets(num_buckets: int, name: str) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1))).alias(name)


def _to_scaled_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their L2 norms, scaled by powers of two to avoid product overflow."""
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(table), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _search_segment(
    segment: pa.Table,
    query_block: pa.Table,
    k: int,
    generate_candidates: _CandidateGenerator,
) -> pa.Table:
    """Find the top ``k`` ids in ``segment`` for each query in ``query_block``."""
    if not len(segment) or not len(query_block):
        return _MATCH_SCHEMA.empty_table()
    ids = segment["vec_id"].to_numpy()
    (vectors, norms), (queries, query_norms) = _to_scaled_matrix(
        segment
    ), _to_scaled_matrix(query_block)
    candidates = generate_candidates(vectors, queries)
    k_with_duplicates = k + len(ids) - len(np.unique(ids))
    buffer = np.empty_like(vectors)
    best_scores: dict[tuple[int, int], float] = {}
    for query_index, (query_id, rows) in enumerate(
        zip(query_block["vec_id"].to_pylist(), candidates)
    ):
        rows = rows[ids[rows] != query_id]
        candidate_vectors = vectors.take(
            rows, axis=0, out=buffer[: len(rows)], mode="clip"
        )
        dot_products = np.einsum("ij,j->i", candidate_vectors, queries[query_index])
        scores = dot_products / (norms[rows] * query_norms[query_index])
        for index in _top_k_indices(scores, ids[rows], k_with_duplicates):
            pair = query_id, ids[rows[index]]
            best_scores[pair] = max(scores[index], best_scores.get(pair, -math.inf))
    matches = [
        dict(zip(_MATCH_SCHEMA.names, (*pair, score)))
        for pair, score in best_scores.items()
    ]
    return pa.Table.from_pylist(matches, _MATCH_SCHEMA)


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by the smaller id."""
    threshold = np.partition(scores, -k)[-k] if k < len(scores) else -math.inf
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.lexsort((ids[indices], -scores[indices]))[:k]]
