"""Byte-level substring deduplication with a depth-limited suffix array.

A full suffix array (Lee et al., 2022) sorts entire suffixes, but only the first ``min_bytes``
determine whether a substring is a duplicate. Suffixes are therefore radix sorted, most significant
digit first, only to that depth. The groups still tied are exactly the duplicate substrings.

The suffix array is built in buckets keyed by anchor (see ``repeats``). An anchor that occurs once
in the corpus cannot have duplicates, so its bytes are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    make_valid_utf8,
    shiftright,
    struct,
    substring,
)

from hemoline.llm import arrays
from hemoline.llm.batches import iter_chunk_slices, with_arrow_columns
from hemoline.llm.corpus import (
    DOC_KEY,
    join_document_results,
    get_keyed_texts,
    text_or_empty,
)
from hemoline.llm.repeats import (
    SPANS_TYPE,
    Windows,
    find_anchor_runs,
    remove_byte_spans,
    merge_spans,
    find_repeated_spans,
)
from hemoline.runtime.workspace import ScratchSpace, scratch_space

_RUN_SCHEMA = "doc_hash long, anchor long, span long, occurrences int"
_DIGIT_BYTES = 8
# Block size for hashing, small enough that the eight-byte hashes fit in the CPU cache.
_HASHED_BYTES = 15_000


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, skew_threshold: int = 1024
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_bytes``-byte substring that also starts earlier.

    "Earlier" means in a document with a smaller id, or at a lower offset in the same document; see
    ``corpus`` for duplicate and null ids. Substrings never cross document boundaries and are
    matched against the original input.

    Every row is returned, with ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal runs of
    bytes), ``kept_bytes`` and ``kept_text``, in which U+FFFD replaces partially removed characters.
    These replace columns of the same name. Null text is treated as empty, and empty input returns
    no rows. ``skew_threshold`` controls when a bucket is split and never affects the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    with scratch_space(docs.sparkSession) as scratch:
        texts = get_keyed_texts(docs).select(*DOC_KEY, col("text").cast("binary"))
        snippets = scratch.store(
            _extract_snippets(texts, _find_shared_runs(texts, min_bytes, scratch))
        )
        grouper = partial(_group_suffixes, min_bytes)
        spans = find_repeated_spans(
            snippets, grouper, min_bytes, skew_threshold, scratch
        )
    return with_arrow_columns(
        join_document_results(docs, spans),
        _remove_spans,
        [text_or_empty(), col("removed_spans")],
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary",
    ).withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes.

    Returns the sort order and a mask marking where each group of equal prefixes starts in it. Each
    pass reads the next eight-byte digit of the suffixes that are still tied, and sorts only the
    groups whose digits differ.
    """
    chunks = arrays.sliding_uint64(data)
    order = np.arange(len(starts))
    is_group_start = np.arange(len(starts)) == 0
    tied_ranks = order.copy()
    positions = starts.copy()
    is_tie_start = is_group_start.copy()
    for byte_offset in range(0, depth, _DIGIT_BYTES):
        digits = arrays.keep_leading_bytes(
            chunks[byte_offset:][positions], depth - byte_offset
        )
        split_indices = np.flatnonzero(arrays.change_mask(digits) & ~is_tie_start)
        if not len(split_indices):
            continue
        group_offsets = np.append(np.flatnonzero(is_tie_start), len(is_tie_start))
        groups_to_sort = arrays.find_row_indices(group_offsets, split_indices)
        groups_to_sort = groups_to_sort[arrays.change_mask(groups_to_sort)]
        group_sizes = group_offsets[groups_to_sort + 1] - group_offsets[groups_to_sort]
        indices = arrays.concat_ranges(group_offsets[groups_to_sort], group_sizes)
        sorted_indices = indices[
            _argsort_within_groups(group_sizes, digits[indices].byteswap())
        ]

        order[tied_ranks[indices]], positions[indices] = (
            order[tied_ranks[sorted_indices]],
            positions[sorted_indices],
        )
        is_tie_start[indices] |= arrays.change_mask(digits[sorted_indices])
        is_group_start[tied_ranks[indices]] = is_tie_start[indices]
        still_tied = ~(is_tie_start & np.roll(is_tie_start, -1))
        tied_ranks = tied_ranks[still_tied]
        positions = positions[still_tied]
        is_tie_start = is_tie_start[still_tied]
    return order, is_group_start


def _argsort_within_groups(group_sizes: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``digits`` within consecutive groups of the given sizes."""
    digit_order = np.argsort(digits)
    sorted_keys = np.sort(
        arrays.lengths_to_row_indices(group_sizes)[digit_order] << 32
        | np.arange(len(digits))
    )
    return digit_order[sorted_keys & 0xFFFFFFFF]


def _group_suffixes(depth: int, data: np.ndarray, offsets: np.ndarray) -> Windows:
    counts = np.maximum(np.diff(offsets) - depth + 1, 0)
    starts = arrays.concat_ranges(offsets[:-1], counts)
    order, is_group_start = sort_suffixes(data, starts, depth)
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return Windows(counts, starts, starts + depth, group_ids)


def _find_shared_runs(texts: DataFrame, depth: int, scratch: ScratchSpace) -> DataFrame:
    """Collect, per ``doc_hash``, the ``runs`` of suffixes whose anchor occurs more than once."""
    raw_runs = texts.select("doc_hash", "text").mapInArrow(
        partial(_find_runs, depth), _RUN_SCHEMA
    )
    runs = scratch.store(raw_runs)
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences")
    )
    duplicate_anchors = scratch.store(
        anchor_counts.filter("occurrences > 1").select("anchor")
    )
    grouped_runs = runs.join(duplicate_anchors, "anchor", "left_semi").groupBy(
        "doc_hash"
    )
    runs_by_doc = scratch.store(
        grouped_runs.agg(collect_list(struct("anchor", "span")).alias("runs"))
    )
    scratch.discard(runs, duplicate_anchors)
    return runs_by_doc


def _extract_snippets(texts: DataFrame, runs: DataFrame) -> DataFrame:
    start = shiftright("span", 32)
    length = col("span").bitwiseAND(2**31 - 1)
    snippet = substring("text", (start + 1).cast("int"), length.cast("int"))
    return (
        texts.join(runs, "doc_hash")
        .select(*DOC_KEY, "text", inline("runs"))
        .select(*DOC_KEY, start.alias("start"), "anchor", snippet.alias("snippet"))
    )


def _find_runs(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each run's anchor, byte span (``start << 32 | length``) and anchor occurrence count."""
    anchor_bytes = max(depth * 8 // 25, 1)
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            texts = batch["text"][chunk_slice]
            data, offsets = arrays.from_binary(texts)
            anchors, starts_with_anchor = _compute_anchors(data, depth, anchor_bytes)
            start_limits = np.maximum(offsets[1:] - depth + 1, offsets[:-1])
            is_full_window = arrays.span_mask(offsets[:-1], start_limits, len(data))
            starts, ends = find_anchor_runs(anchors, is_full_window, offsets)
            # If a run continues after its anchor leaves the sliding window, the anchor recurs.
            anchor_positions = np.flatnonzero(starts_with_anchor)
            extra_occurrences = np.searchsorted(
                anchor_positions, ends - 1
            ) - np.searchsorted(anchor_positions, starts)
            doc_indices = arrays.find_row_indices(offsets, starts)
            yield pa.record_batch(
                {
                    "doc_hash": batch["doc_hash"][chunk_slice].take(doc_indices),
                    "anchor": anchors[starts].view(np.int64),
                    "span": (starts - offsets[doc_indices]) << 32
                    | (ends - starts + depth - 1),
                    "occurrences": (1 + extra_occurrences).astype(np.int32),
                }
            )


def _compute_anchors(
    data: np.ndarray, depth: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of each ``depth``-byte window, and whether the window starts with it."""
    num_windows = max(len(data) - depth + 1, 0)
    anchors = np.empty(num_windows, np.uint64)
    starts_with_anchor = np.empty(num_windows, bool)
    chunks = arrays.sliding_uint64(data)
    prefix_bytes = min(anchor_bytes, 8)
    for block_start in range(0, num_windows, _HASHED_BYTES):
        block = slice(block_start, min(block_start + _HASHED_BYTES, num_windows))
        prefixes = arrays.keep_leading_bytes(
            chunks[block_start : block.stop + depth - prefix_bytes], prefix_bytes
        )
        hashes = arrays.reduce_windows(
            prefixes, anchor_bytes, arrays.chain, prefix_bytes
        )
        anchors[block] = arrays.reduce_windows(
            hashes, depth - anchor_bytes + 1, np.minimum
        )
        starts_with_anchor[block] = hashes[: block.stop - block_start] == anchors[block]
    return anchors, starts_with_anchor


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    data, offsets = arrays.from_binary(texts)
    starts, ends, removal_columns = merge_spans(spans, offsets)
    kept_bytes = remove_byte_spans(data, offsets, starts, ends)
    return {"n_bytes": np.diff(offsets), **removal_columns, "kept_bytes": kept_bytes}
