"""Word-level substring deduplication with a count-min sketch prefilter.

The first pass sketches the word windows in each corpus partition. The merged sketch can only
overestimate a count (Cormode and Muthukrishnan, 2005), so a window with a count of one is unique.
The second pass groups the remaining windows by their exact words to eliminate false positives.

A sketch large enough for the corpus would not fit on one machine, so it is sharded by hash, and the
number of shards grows with the corpus. A partition's sketch is sparse: four bytes per distinct
window, with no text or position. Each shard sums the partition sketches into a table of counters
and returns the candidate duplicate entries to each partition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

from hemoline.llm import arrays
from hemoline.llm.batches import with_arrow_columns
from hemoline.llm.corpus import (
    DOC_KEY,
    join_document_results,
    get_keyed_texts,
    text_or_empty,
)
from hemoline.llm.repeats import (
    SNIPPET_SCHEMA,
    SPANS_TYPE,
    Windows,
    find_anchor_runs,
    remove_byte_spans,
    merge_spans,
    find_repeated_spans,
)
from hemoline.llm.words import Words
from hemoline.runtime.sizing import estimate_num_partitions
from hemoline.runtime.workspace import scratch_space

_SKETCH_SCHEMA = "part int, shard int, entries binary"


@dataclass(frozen=True)
class CountMinConfig:
    """Count-min sketch dimensions. These affect performance only, never the result.

    The sketch has ``depth`` rows, each with ``counters_per_window`` counters per window, and one
    shard per ``shard_bytes`` of text. Each corpus partition holds about ``part_bytes``.
    With the defaults, the false positive rate is about one in 300 unique windows.
    """

    depth: int = 4
    counters_per_window: float = 4.0
    shard_bytes: int = 2**22
    part_bytes: int = 2**21

    def estimate(self, fingerprints: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum ``counts`` into one shard's counters and return an upper bound per fingerprint."""
        width = math.ceil(self.counters_per_window * len(fingerprints))
        estimates = np.full(len(fingerprints), np.iinfo(np.uint32).max, np.uint32)
        hashes = fingerprints
        for _ in range(self.depth):
            hashes = arrays.mix(hashes)
            buckets = ((hashes >> 32) * np.uint64(width) >> 32).view(np.int64)
            counters = np.zeros(width, np.uint32)
            np.add.at(counters, buckets, counts)
            np.minimum(estimates, counters[buckets], out=estimates)
        return estimates


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    sketch: CountMinConfig = CountMinConfig(),
    skew_threshold: int = 1024,
) -> DataFrame:
    """Remove every word covered by a ``min_words``-word sequence that also starts earlier.

    "Earlier" means in a document with a smaller id, or at a lower offset in the same document; see
    ``corpus`` for duplicate and null ids. Words must match exactly, but the whitespace between them
    may differ. Windows never cross document boundaries and are matched against the original input.

    Every row is returned, with ``n_words``, ``n_removed``, ``removed_spans`` (maximal runs of
    words) and ``kept_text``, which omits those words and their trailing whitespace. These replace
    columns of the same name. Null text is treated as empty, and empty input returns no rows.
    ``skew_threshold`` controls when a bucket is split and never affects the result.
    """
    with scratch_space(docs.sparkSession) as scratch:
        snippets = scratch.store(find_candidate_repeats(docs, min_words, sketch))
        grouper = partial(_group_windows, min_words)
        spans = find_repeated_spans(
            snippets, grouper, min_words, skew_threshold, scratch
        )
    return with_arrow_columns(
        join_document_results(docs, spans),
        _remove_spans,
        [text_or_empty(), col("removed_spans")],
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text binary",
    ).withColumn("kept_text", col("kept_text").cast("string"))


def find_candidate_repeats(
    docs: DataFrame, min_words: int = 20, sketch: CountMinConfig = CountMinConfig()
) -> DataFrame:
    """Return windows with an estimated count above one, as ``repeats.SNIPPET_SCHEMA`` rows."""
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = get_keyed_texts(docs).drop("doc_id")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / sketch.shard_bytes)
    num_partitions = math.ceil(total_bytes / sketch.part_bytes)
    num_tasks = estimate_num_partitions(texts)

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        return df.repartitionById(num_tasks, id_col).groupBy(id_col)

    # Both passes group the same rows by the same key, so Spark shuffles the texts only once.
    partition_id = pmod("doc_hash", lit(num_partitions)).cast("int")
    partitions = repartition_and_group(texts.withColumn("part", partition_id), "part")
    sketches = partitions.applyInArrow(
        lambda partition: _sketch_partition(partition, min_words, num_shards),
        _SKETCH_SCHEMA,
    )
    candidates = repartition_and_group(sketches, "shard").applyInArrow(
        lambda shard: _merge_shard(shard, sketch), _SKETCH_SCHEMA
    )
    return partitions.cogroup(repartition_and_group(candidates, "part")).applyInArrow(
        lambda partition, entries: _flagged_snippets(
            partition, entries, min_words, num_shards
        ),
        SNIPPET_SCHEMA,
    )


def _sketch_keys(
    words: Words, hashes: np.ndarray, width: int, num_shards: int
) -> np.ndarray:
    """Pack each window's shard id (high 32 bits) and even fingerprint (low 32 bits) into a key."""
    window_hashes = arrays.mix(
        arrays.reduce_windows(hashes, width, arrays.chain)[words.window_starts(width)]
    )
    return (window_hashes >> 32) * np.uint64(
        num_shards
    ) >> 32 << 32 | window_hashes & 0xFFFFFFFE


def _sketch_partition(partition: pa.Table, width: int, num_shards: int) -> pa.Table:
    """Build a partition's sparse sketch, with one row per shard.

    Each entry is a fingerprint whose lowest bit is set if it occurs more than once.
    """
    words = Words.find(*arrays.from_binary(partition["text"].combine_chunks()))
    keys = np.sort(_sketch_keys(words, words.hashes(), width, num_shards))
    is_first = arrays.change_mask(keys)
    keys = (keys | ~np.roll(is_first, -1))[is_first]
    shard_starts = np.flatnonzero(arrays.change_mask(keys >> 32))
    return pa.table(
        {
            "part": pa.repeat(partition["part"][0], len(shard_starts)),
            "shard": (keys[shard_starts] >> 32).astype(np.int32),
            "entries": arrays.to_binary(
                keys.astype("<u4"), np.append(shard_starts, len(keys))
            ),
        }
    )


def _decode_entries(sketches: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.from_binary(sketches["entries"].combine_chunks())
    return data.view("<u4"), offsets // 4


def _merge_shard(sketches: pa.Table, sketch: CountMinConfig) -> pa.Table:
    """Filter the partition sketches to fingerprints whose merged count estimate exceeds one."""
    entries, offsets = _decode_entries(sketches)
    fingerprints = entries & 0xFFFFFFFE
    candidate_indices = np.flatnonzero(
        sketch.estimate(fingerprints, 1 + (entries & 1)) > 1
    )
    offsets = np.searchsorted(candidate_indices, offsets)
    candidates = sketches.select(["part", "shard"])
    candidates = candidates.append_column(
        "entries", arrays.to_binary(fingerprints[candidate_indices], offsets)
    )
    return candidates.filter(np.diff(offsets) > 0)


def _flagged_snippets(
    partition: pa.Table, candidates: pa.Table, width: int, num_shards: int
) -> pa.Table:
    words = Words.find(*arrays.from_binary(partition["text"].combine_chunks()))
    hashes = words.hashes()
    fingerprints, offsets = _decode_entries(candidates)
    shard_ids = candidates["shard"].to_numpy().astype(np.int64)
    candidate_keys = np.repeat(shard_ids, np.diff(offsets)) << 32 | fingerprints
    keys = _sketch_keys(words, hashes, width, num_shards).view(np.int64)
    is_candidate = np.zeros(len(hashes), bool)
    is_candidate[words.window_starts(width)] = pc.is_in(keys, pa.array(candidate_keys))

    anchor_words = max(width * 2 // 5, 1)
    ngram_hashes = arrays.reduce_windows(hashes, anchor_words, arrays.chain)
    anchors = arrays.reduce_windows(ngram_hashes, width - anchor_words + 1, np.minimum)
    starts, ends = find_anchor_runs(anchors, is_candidate, words.offsets)
    doc_indices = arrays.find_row_indices(words.offsets, starts)
    return pa.table(
        {
            **{name: partition[name].take(doc_indices) for name in DOC_KEY},
            "start": starts - words.offsets[doc_indices],
            "anchor": anchors[starts].view(np.int64),
            "snippet": _join_words(words, starts, ends - starts + width - 1),
        }
    )


def _join_words(words: Words, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Join each run of words with single spaces, so that equal windows are byte-identical."""
    selected_words = words.spellings().take(arrays.concat_ranges(starts, counts))
    return pc.binary_join(
        arrays.to_lists(selected_words, arrays.lengths_to_offsets(counts)), b" "
    )


def _group_windows(width: int, data: np.ndarray, offsets: np.ndarray) -> Windows:
    words = Words.find(data, offsets)
    word_ids, _ = words.dictionary()
    window_starts = words.window_starts(width)
    window_word_ids = np.lib.stride_tricks.sliding_window_view(word_ids, width)[
        window_starts
    ]
    windows = arrays.to_binary(
        window_word_ids.ravel(), np.arange(len(window_starts) + 1) * width
    )
    return Windows(
        counts=words.counts - width + 1,
        starts=words.starts[window_starts],
        ends=words.ends[window_starts + width - 1],
        groups=windows.dictionary_encode().indices.to_numpy(),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    data, offsets = arrays.from_binary(texts)
    words = Words.find(data, offsets)
    span_starts, span_ends, removal_columns = merge_spans(spans, words.offsets)
    text_ends = offsets[arrays.find_row_indices(words.offsets, span_starts) + 1]
    byte_ends = np.minimum(np.append(words.starts, len(data))[span_ends], text_ends)
    kept_text = remove_byte_spans(data, offsets, words.starts[span_starts], byte_ends)
    return {"n_words": words.counts, **removal_columns, "kept_text": kept_text}
