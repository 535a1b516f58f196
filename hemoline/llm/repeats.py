"""Duplicate text window detection, shared by byte-level and word-level passage deduplication.

Shuffling every window would multiply the corpus size by the window length. Instead, each window is
keyed by its *anchor*: the minimum hash of its shorter substrings (a minimizer; Roberts et al.,
2004). Identical windows share an anchor, and adjacent windows usually do too, so a run of them is
shuffled as one short *snippet*. Hashes are only used for partitioning; matching compares the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from hemoline.llm import arrays
from hemoline.llm.batches import rebatch_by_key
from hemoline.llm.corpus import DOC_KEY
from hemoline.operators.joins import join_lookup
from hemoline.runtime.sizing import estimate_num_partitions
from hemoline.runtime.workspace import ScratchSpace, materialize

SNIPPET_SCHEMA = (
    "doc_order long, doc_hash long, start long, anchor long, snippet binary"
)
SPANS_TYPE = "array<struct<start: long, end: long>>"
_WINDOW_RUN_SCHEMA = (
    "doc_order long, doc_hash long, start long, windows long, snippet binary"
)
_SNIPPET_WINDOWS = 128
_BATCH_WINDOWS = 2**15


class Windows(NamedTuple):
    """The ordered windows of a snippet batch: per-snippet counts, byte ranges and group ids.

    Two windows share a group id if and only if they are equal. Ids are less than the window count.
    """

    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    groups: np.ndarray


WindowGrouper = Callable[[np.ndarray, np.ndarray], Windows]


def find_anchor_runs(
    anchors: np.ndarray, mask: np.ndarray, text_starts: np.ndarray
) -> tuple:
    """Return the starts and ends of runs of windows in ``mask`` that share an anchor and a text.

    ``text_starts`` holds the start position of each text. Runs longer than ``_SNIPPET_WINDOWS``
    are split.
    """
    breaks = np.append(
        np.flatnonzero(arrays.change_mask(anchors)),
        text_starts[text_starts < len(anchors)],
    )
    starts, ends = arrays.runs(mask[: len(anchors)], breaks)
    chunk_counts = -((starts - ends) // _SNIPPET_WINDOWS)
    starts = np.repeat(starts, chunk_counts) + _SNIPPET_WINDOWS * arrays.concat_ranges(
        0, chunk_counts
    )
    return starts, np.minimum(starts + _SNIPPET_WINDOWS, np.repeat(ends, chunk_counts))


def find_repeated_spans(
    snippets: DataFrame,
    grouper: WindowGrouper,
    width: int,
    skew_threshold: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``removed_spans`` per ``DOC_KEY``: the windows that also occur earlier in the corpus.

    ``snippets`` is a materialised table with ``SNIPPET_SCHEMA``. An anchor whose snippet count
    ``n`` exceeds ``skew_threshold`` is salted into ``sqrt(n)`` buckets. The first occurrences from
    each salted bucket are compared in a second pass, keyed by the window's own hash. This limits
    groups to roughly ``sqrt(n)`` rows, whether the skew comes from duplicates or from different
    texts that share a common phrase.
    """
    hot_anchors = (
        snippets.groupBy("anchor").count().filter(col("count") > skew_threshold)
    )
    bucket_counts = scratch.store(
        hot_anchors.select("anchor", ceil(sqrt("count")).alias("buckets"))
    )
    salt = pmod(xxhash64(*DOC_KEY, "start"), col("buckets"))
    salted = join_lookup(snippets, bucket_counts, "anchor", how="left").withColumns(
        {"bucket": xxhash64("anchor", salt), "partial": isnotnull("buckets")}
    )
    first_pass = scratch.store(
        _compare(salted, grouper, estimate_num_partitions(snippets))
    )

    unresolved = first_pass.filter(isnotnull("snippet")).withColumns(
        {"bucket": xxhash64("snippet"), "partial": lit(False)}
    )
    second_pass = _compare(unresolved, grouper, estimate_num_partitions(first_pass))
    duplicates = first_pass.filter(isnull("snippet")).unionByName(second_pass)
    span = struct("start", (col("start") + col("windows") + (width - 1)).alias("end"))
    return materialize(
        duplicates.groupBy(*DOC_KEY).agg(collect_list(span).alias("removed_spans"))
    )


def merge_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Merge each text's overlapping or adjacent spans, given as ``SPANS_TYPE``.

    Returns the merged starts and ends as positions in the concatenated texts delimited by
    ``offsets``, and the columns ``n_removed`` and ``removed_spans``.
    """
    flat_spans, span_offsets = arrays.from_lists(spans)
    text_idx = arrays.lengths_to_row_indices(np.diff(span_offsets))
    starts, ends = (
        np.sort(bound.to_numpy() + offsets[text_idx]) for bound in flat_spans.flatten()
    )
    is_new_span = arrays.change_mask(text_idx)
    is_new_span[1:] |= starts[1:] > ends[:-1]
    text_idx, starts, ends = (
        text_idx[is_new_span],
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
    )

    span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    merged = arrays.to_struct_array(
        start=starts - offsets[text_idx], end=ends - offsets[text_idx]
    )
    columns = {
        "n_removed": arrays.row_sums(ends - starts, span_offsets),
        "removed_spans": arrays.to_lists(merged, span_offsets),
    }
    return starts, ends, columns


def remove_byte_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte spans, given in ascending order, and return the texts as Arrow binaries."""
    removed_before = arrays.lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, offsets)
    ]
    return arrays.to_binary(
        data[~arrays.span_mask(starts, ends, len(data))], offsets - removed_before
    )


def _compare(
    snippets: DataFrame, grouper: WindowGrouper, num_partitions: int
) -> DataFrame:
    return (
        snippets.select("bucket", "partial", *DOC_KEY, "start", "snippet")
        .repartition(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_find_bucket_repeats, grouper), _WINDOW_RUN_SCHEMA)
    )


def _find_bucket_repeats(
    grouper: WindowGrouper, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows, then unresolved windows with text for the second pass."""
    for batch in rebatch_by_key(batches, "bucket"):
        # Snippets of one document do not share windows, so this puts all windows in corpus order.
        batch = batch.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
        data, offsets = arrays.from_binary(batch["snippet"])
        windows = grouper(data, offsets)
        window_offsets = arrays.lengths_to_offsets(windows.counts)
        window_idx = np.arange(len(windows.groups))
        first_occurrence = np.full(len(window_idx), len(window_idx))
        np.minimum.at(first_occurrence, windows.groups, window_idx)
        is_duplicate = window_idx > first_occurrence[windows.groups]

        starts, ends = arrays.runs(is_duplicate, window_offsets)
        yield _build_window_run_batch(
            batch, window_offsets, starts, ends, pa.nulls(len(starts), pa.binary())
        )
        is_salted = np.repeat(
            batch["partial"].to_numpy(zero_copy_only=False), windows.counts
        )
        unresolved, text_bytes = (
            np.flatnonzero(is_salted & ~is_duplicate),
            data.tobytes(),
        )
        for chunk in np.array_split(unresolved, len(unresolved) // _BATCH_WINDOWS + 1):
            spans = zip(windows.starts[chunk].tolist(), windows.ends[chunk].tolist())
            texts = pa.array(
                [text_bytes[start:end] for start, end in spans], pa.binary()
            )
            yield _build_window_run_batch(
                batch, window_offsets, chunk, chunk + 1, texts
            )


def _build_window_run_batch(
    batch: pa.RecordBatch,
    window_offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    texts: pa.Array,
) -> pa.RecordBatch:
    row_idx = arrays.find_row_indices(window_offsets, starts)
    return pa.record_batch(
        {
            **{name: batch[name].take(row_idx) for name in DOC_KEY},
            "start": batch["start"].to_numpy()[row_idx]
            + starts
            - window_offsets[row_idx],
            "windows": ends - starts,
            "snippet": texts,
        }
    )
