"""An exact Jaccard self-join on word shingles, in size-banded tiles.

1. Documents with identical shingle sets form an equivalence *class*, represented by the first one.
2. Blocking on size bands alone would leave a constant fraction of all pairs. So within a band,
   classes that share a signature are grouped into a *neighbourhood*, keyed by their minimum set
   key. Every linked pair (one that meets the similarity threshold) shares a neighbourhood (see
   ``shingle_sets.signatures``), and most classes belong to none.
3. Each neighbourhood is split into chunks of bounded size, and a *tile* is one or two chunks.
   Within a tile, bitmaps prune most pairs and the rest are verified on sorted arrays.

To find groups, a large neighbourhood is first tiled as a chain of adjacent chunks, with its most
typical class replicated to every tile as a pivot. This connects a large cluster of near-duplicates
at linear cost, even if they link only through their original. Only the classes outside the largest
component are then compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hemoline.llm import arrays
from hemoline.llm.batches import iter_chunk_slices, rebatch_by_key
from hemoline.llm.corpus import (
    DOC_KEY,
    deduplicate_documents,
    join_document_results,
    get_keyed_texts,
)
from hemoline.llm.shingle_sets import (
    BANDS,
    SimilarityConfig,
    build_shingle_sets,
    signatures,
    find_tile_links,
)
from hemoline.operators.components import connected_components
from hemoline.runtime.parallel import run_concurrently
from hemoline.runtime.sizing import estimate_num_partitions
from hemoline.runtime.workspace import ScratchSpace, materialize, scratch_space

# The two halves of a shingle set's 128-bit fingerprint.
_SET_KEY = ["set_key", "set_check"]
_PROFILE_SCHEMA = (
    "doc_id long, doc_order long, doc_hash long, n_shingles long, set_key long, set_check long, "
    "signatures array<long>"
)
_CHUNK_SHINGLES = 2**20
# Chain tiling costs the same at any chunk size, and small chunks balance the load better.
_CHAIN_CHUNK_DOCS = 64


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_docs: int = 512,
) -> DataFrame:
    """Group documents into connected components of the similarity graph.

    Returns one row per document (duplicate rows count as one, see ``corpus``) with ``doc_id``,
    ``n_shingles``, ``component_id`` (the minimum id in its group), ``class_id`` (the minimum id
    with an identical shingle set), ``is_first`` (true for exactly one document per group) and the
    ``DOC_KEY``. A component or class id is null only if all of its documents have null ids.

    Text that is null or has no words has no shingles and matches nothing. The threshold is
    inclusive. Other columns are ignored, and empty input returns no rows. ``chunk_docs`` only
    controls the tile size and never affects the result.
    """
    with scratch_space(docs.sparkSession) as scratch:
        join = _JaccardJoin(docs, similarity, chunk_docs, scratch)
        classes = scratch.store(_with_components(join.classes, join.components()))
        representatives = scratch.store(
            classes.groupBy("component").agg(F.min("first").alias("leader"))
        )
        is_first = struct(*DOC_KEY) == col("leader").dropFields("doc_id")
        return materialize(
            join.profiles.join(
                classes.join(representatives, "component"), _SET_KEY
            ).select(
                "doc_id",
                "n_shingles",
                col("leader.doc_id").alias("component_id"),
                col("first.doc_id").alias("class_id"),
                is_first.alias("is_first"),
                *DOC_KEY,
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row of ``docs``, with all columns, per group from ``find_near_duplicate_groups``."""
    duplicate_keys = (
        find_near_duplicate_groups(docs, similarity)
        .filter(~col("is_first"))
        .select(*DOC_KEY)
    )
    return join_document_results(
        deduplicate_documents(docs), duplicate_keys, "left_anti"
    )


def find_similar_class_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_docs: int = 512,
) -> DataFrame:
    """Return each pair of similar classes once: ``class_id``, ``other_class_id`` and ``jaccard``.

    The ids match ``find_near_duplicate_groups``, which gives class membership. The output is
    quadratic in the number of distinct, mutually similar texts, so prefer groups where possible.
    """
    with scratch_space(docs.sparkSession) as scratch:
        join = _JaccardJoin(docs, similarity, chunk_docs, scratch)
        links = scratch.store(join.all_links().distinct())
        for endpoint in ("a", "b"):
            endpoint_docs = join.classes.select(
                col("node").alias(endpoint), col("first").alias(f"{endpoint}_doc")
            )
            links = links.join(endpoint_docs, endpoint)
        return materialize(
            links.select(
                least("a_doc", "b_doc")["doc_id"].alias("class_id"),
                greatest("a_doc", "b_doc")["doc_id"].alias("other_class_id"),
                "jaccard",
            )
        )


class _JaccardJoin:
    """Materialized intermediate tables for one self-join. Each ``node`` identifies a class."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        chunk_docs: int,
        scratch: ScratchSpace,
    ) -> None:
        self._similarity = similarity
        self._store = scratch.store
        spark = docs.sparkSession
        texts = get_keyed_texts(docs)
        self.profiles = self._store(
            texts.mapInArrow(partial(_profile_documents, similarity), _PROFILE_SCHEMA)
        )
        self.classes, neighbourhoods = run_concurrently(
            spark, self._find_classes, self._gather
        )

        members = self._store(
            neighbourhoods.join(self.classes, "set_key").drop(*_SET_KEY)
        )
        pivot = max_by("node", "typicality").alias("pivot")
        sizes = members.groupBy("neighbourhood").agg(count("*").alias("size"), pivot)
        candidate_keys = members.select(
            "node", *(f"first.{name}" for name in DOC_KEY)
        ).distinct()
        sizes, self._texts = run_concurrently(
            spark,
            lambda: self._store(sizes.filter("size > 1")),
            lambda: self._store(
                texts.join(candidate_keys.hint("merge"), DOC_KEY).select("node", "text")
            ),
        )
        chunk_size = least(ceil(_CHUNK_SHINGLES / F.pow(2, "band")), lit(chunk_docs))
        members_with_sizes = members.join(sizes, "neighbourhood").withColumn(
            "chunk_size", chunk_size
        )
        # Materialize: Spark splits a skewed join only if no later step reuses its partitioning.
        self._members = self._store(
            members_with_sizes.select(
                "neighbourhood", "node", "size", "pivot", "chunk_size"
            )
        )

    def components(self) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that has at least one link."""
        num_chunks = ceil(col("size") / least("chunk_size", lit(_CHAIN_CHUNK_DOCS)))
        chunk_id = _assign_chunk(num_chunks)
        last_tile = greatest(num_chunks - 2, lit(0))
        tiles = sequence(greatest(chunk_id - 1, lit(0)), least(chunk_id, last_tile))
        tiled_members = self._members.withColumn("tile", explode(tiles))
        pivots = (
            tiled_members.filter(num_chunks > 2)
            .withColumn("node", col("pivot"))
            .distinct()
        )
        links = self._store(
            self._compare(_with_components(tiled_members.union(pivots)), spanning=True)
        )
        components = connected_components(links)

        large_neighbourhoods = self._store(self._members.filter(num_chunks > 2))
        if large_neighbourhoods.isEmpty():
            return components
        extra_links = self._store(
            self._links_of_outsiders(large_neighbourhoods, components)
        )
        return (
            components
            if extra_links.isEmpty()
            else connected_components(links.union(extra_links))
        )

    def all_links(self) -> DataFrame:
        """Return all links, possibly with duplicates."""
        num_chunks = _chunk_count(col("size"))
        tiles = _chunk_pair_tiles(
            _assign_chunk(num_chunks), greatest(num_chunks, lit(2))
        )
        tiled_members = _with_components(self._members).withColumn(
            "tile", explode(tiles)
        )
        return self._compare(tiled_members, spanning=False)

    def _find_classes(self) -> DataFrame:
        first_doc = F.min(struct(*DOC_KEY, "doc_id")).alias("first")
        classes = self.profiles.groupBy(*_SET_KEY).agg(first_doc)
        return self._store(classes.withColumn("node", monotonically_increasing_id()))

    def _gather(self) -> DataFrame:
        """Assign each ``set_key`` to neighbourhoods and score how frequent its signatures are.

        Linked sets share several signatures but only need to be grouped under the rarest one.
        Each set can therefore skip its most frequent signatures, which prevents boilerplate from
        grouping unrelated documents.
        """
        postings = self.profiles.select(
            "set_key", explode("signatures").alias("signature")
        )
        shared_signatures = self._store(
            postings.groupBy("signature")
            .agg(
                F.min("set_key").alias("least"),
                F.max("set_key").alias("most"),
                count("*").alias("uses"),
            )
            .filter("least < most")
            .drop("most")
        )
        min_overlap_by_band = lit(
            [self._similarity.common_signatures(band) for band in range(BANDS // 2)]
        )
        return self._store(
            postings.join(shared_signatures, "signature")
            .withColumn("band", pmod("signature", lit(BANDS)).cast("int"))
            .groupBy("set_key", "band")
            .agg(
                collect_set(struct("uses", "signature", "least")).alias("found"),
                F.sum(log("uses")).alias("typicality"),
            )
            .withColumn(
                "least",
                explode(_rarest_signature_sets(get(min_overlap_by_band, "band"))),
            )
            .withColumn("neighbourhood", xxhash64("least", "band"))
            .drop("found", "least")
        )

    def _links_of_outsiders(
        self, members: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Compare the classes outside each neighbourhood's largest component with all others."""
        members = self._store(_with_components(members, components))
        component_sizes = members.groupBy("neighbourhood", "component").count()
        largest_component = F.max(struct("count", "component")).alias("core")
        core_components = self._store(
            component_sizes.groupBy("neighbourhood").agg(largest_component)
        )
        num_other_chunks = _chunk_count(col("size") - col("core.count"))
        num_core_chunks = _chunk_count(col("core.count"))
        tiles = when(
            col("component") == col("core.component"),
            _chunk_pair_tiles(
                num_other_chunks + _assign_chunk(num_core_chunks), num_other_chunks
            ),
        ).otherwise(
            _chunk_pair_tiles(
                _assign_chunk(num_other_chunks), num_other_chunks + num_core_chunks
            )
        )
        members_to_compare = members.join(core_components, "neighbourhood").filter(
            num_other_chunks > 0
        )
        return self._compare(
            members_to_compare.withColumn("tile", explode(tiles)), spanning=True
        )

    def _compare(self, tiled_members: DataFrame, spanning: bool) -> DataFrame:
        """Partition member texts by neighbourhood and ``tile``, then find links in each tile."""
        return (
            tiled_members.join(self._texts, "node")
            .select(
                xxhash64("neighbourhood", "tile").alias("tile"),
                "node",
                "component",
                "text",
            )
            .repartition(estimate_num_partitions(self._texts), "tile")
            .sortWithinPartitions("tile")
            .mapInArrow(
                partial(_find_links, self._similarity, spanning),
                "a long, b long, jaccard double",
            )
        )


def _rarest_signature_sets(min_overlap: Column) -> Column:
    """Return the ``least`` set keys of all but the ``min_overlap - 1`` most frequent signatures."""
    prefix_length = greatest(size("found") - min_overlap + 1, lit(0))
    return array_distinct(F.slice(sort_array("found"), 1, prefix_length)["least"])


def _with_components(
    nodes: DataFrame, components: DataFrame | None = None
) -> DataFrame:
    if components is None:
        return nodes.withColumn("component", col("node"))
    labelled_nodes = nodes.join(components, "node", "left")
    return labelled_nodes.withColumn("component", coalesce("component", "node"))


def _chunk_count(num_members: Column) -> Column:
    return ceil(num_members / col("chunk_size"))


def _assign_chunk(num_chunks: Column) -> Column:
    return pmod(xxhash64("neighbourhood", "node"), num_chunks)


def _chunk_pair_tiles(chunk_id: Column, num_chunks: Column) -> Column:
    """Return the tile ids that pair ``chunk_id`` with every other chunk id below ``num_chunks``."""
    other_ids = array_remove(sequence(lit(0), num_chunks - 1), chunk_id)
    return transform(
        other_ids,
        lambda other_id: least(chunk_id, other_id) * 2**31
        + greatest(chunk_id, other_id),
    )


def _profile_documents(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"]):
            shingles, offsets = build_shingle_sets(
                batch["text"][row_slice], similarity.shingle_words
            )
            sizes = np.diff(offsets)
            hash_sums = (
                arrays.row_sums(hashes, offsets)
                for hashes in (shingles, arrays.mix(shingles))
            )
            # Empty sets must not match each other, so use the document key as their fingerprint.
            fingerprint = {
                name: np.where(
                    sizes > 0,
                    hash_sum.view(np.int64),
                    batch[fallback_column][row_slice].to_numpy(),
                )
                for name, hash_sum, fallback_column in zip(
                    _SET_KEY, hash_sums, reversed(DOC_KEY)
                )
            }
            yield pa.record_batch(
                {
                    **{name: batch[name][row_slice] for name in ("doc_id", *DOC_KEY)},
                    "n_shingles": sizes,
                    **fingerprint,
                    "signatures": arrays.to_lists(
                        *signatures(shingles, offsets, similarity)
                    ),
                }
            )


def _find_links(
    similarity: SimilarityConfig, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    small_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"])
    )
    for batch in rebatch_by_key(small_batches, "tile"):
        shingle_sets = []
        for row_slice in iter_chunk_slices(batch["text"]):
            shingles, offsets = build_shingle_sets(
                batch["text"][row_slice], similarity.shingle_words
            )
            shingle_sets += np.split(shingles, offsets[1:-1])
        tiles, nodes, components = (
            batch[name].to_numpy() for name in ("tile", "node", "component")
        )
        links = [
            (start + a, start + b, overlap)
            for start, end in pairwise(
                [*np.flatnonzero(arrays.change_mask(tiles)), len(tiles)]
            )
            for a, b, overlap in find_tile_links(
                shingle_sets[start:end], components[start:end], similarity, spanning
            )
        ]
        a, b, overlap = np.array(links, np.int64).reshape(-1, 3).T
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        jaccard = overlap / (sizes[a] + sizes[b] - overlap)
        yield pa.record_batch({"a": nodes[a], "b": nodes[b], "jaccard": jaccard})
