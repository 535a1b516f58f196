"""Build word shingle sets, compute their signatures and compare a tile of them within one task.

A set is a sorted array of 64-bit shingle hashes. Its *band* is the bit length of its size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hemoline.llm import arrays
from hemoline.llm.words import Words

BANDS = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words, and the minimum Jaccard similarity in percent for sets to match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent must be from 1 to 100")

    def links(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets match, given their ``overlap`` and the sum of their sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def max_distance(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum symmetric difference between a set of this size and any match."""
        return size * (100 - self.percent) // self.percent

    def common_signatures(self, band: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum number of signatures matching sets share in the larger set's band."""
        return self.max_distance(2**band) // 5 + 3


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set as values and offsets, after lower-casing ASCII letters.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    data, text_offsets = arrays.from_binary(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    words = Words.find(data + is_upper * np.uint8(32), text_offsets)
    padded_offsets = arrays.lengths_to_offsets(np.maximum(words.counts, width))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[arrays.concat_ranges(padded_offsets[:-1], words.counts)] = (
        words.hashes()
    )

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    window_hashes = arrays.reduce_windows(padded_hashes, width, arrays.chain)
    shingles = arrays.mix(
        window_hashes[arrays.concat_ranges(padded_offsets[:-1], counts)]
    )
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = arrays.change_mask(shingles)
    is_distinct[offsets[:-1][counts > 0]] = True
    return shingles[is_distinct], arrays.lengths_to_offsets(is_distinct)[offsets]


def signatures(
    shingles: np.ndarray, offsets: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's blocking keys for candidate generation, as values and offsets.

    Matching sets are guaranteed to share keys, while other sets rarely do. Within a band, the hash
    range is split into equal buckets, and a signature is the hash of a set's shingles in one
    bucket. Sets that differ in ``d`` shingles differ in at most ``d`` buckets (Arasu, Ganti and
    Kaushik, 2006), so if each emits its ``d + c`` largest buckets, they share at least ``c``. A set
    emits signatures for every band that could contain a larger match; a signature modulo ``BANDS``
    gives its band.
    """
    sizes = np.diff(offsets)
    max_distances = similarity.max_distance(sizes)
    min_band, max_band = (
        np.frexp(size)[1].astype(np.int64) for size in (sizes, sizes + max_distances)
    )
    # A set with a maximum distance of zero only matches exact duplicates, so it gets no signatures.
    band_counts = (max_band - min_band + 1) * (max_distances > 0)
    row_idx = arrays.lengths_to_row_indices(band_counts)
    band = arrays.concat_ranges(min_band, band_counts)
    min_shared = similarity.common_signatures(band)
    num_buckets = similarity.max_distance(2**band) + min_shared
    num_signatures = max_distances[row_idx] + min_shared

    bucket_offsets = arrays.lengths_to_offsets(num_buckets)
    band_shingles = shingles[arrays.concat_ranges(offsets[row_idx], sizes[row_idx])]
    bucket = (band_shingles >> 32).view(np.int64) * np.repeat(
        num_buckets, sizes[row_idx]
    ) >> 32
    bucket_sizes = np.bincount(
        bucket + np.repeat(bucket_offsets[:-1], sizes[row_idx]),
        minlength=bucket_offsets[-1],
    )
    bucket_sums = arrays.row_sums(
        band_shingles, arrays.lengths_to_offsets(bucket_sizes)
    )

    sort_keys = arrays.lengths_to_row_indices(num_buckets) << 8 | 255 - np.minimum(
        bucket_sizes, 255
    )
    largest_first = np.sort(sort_keys << 32 | np.arange(len(bucket_sizes))) & 0xFFFFFFFF
    top_buckets = largest_first[
        arrays.concat_ranges(bucket_offsets[:-1], num_signatures)
    ]
    local_bucket_idx = top_buckets - np.repeat(bucket_offsets[:-1], num_signatures)
    hashes = arrays.mix(arrays.mix(local_bucket_idx) + bucket_sums[top_buckets]).view(
        np.int64
    )
    keys = hashes // BANDS * BANDS + np.repeat(band, num_signatures)
    return (
        keys,
        arrays.lengths_to_offsets(num_signatures)[
            arrays.lengths_to_offsets(band_counts)
        ],
    )


def find_tile_links(
    sets: Sequence[np.ndarray],
    groups: np.ndarray,
    similarity: SimilarityConfig,
    spanning_forest: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield the indices and overlap of each matching pair of ``sets`` from different ``groups``.

    Each differing bit in two sets' bitmaps implies a shingle that only one of them has, which
    gives an upper bound on their overlap (Sandes, Teodoro and Melo, 2020). Only pairs that pass
    this bitmap filter are intersected. With ``spanning_forest``, a match merges the two groups,
    and the remaining pairs between them are skipped.
    """
    order = np.argsort([len(shingles) for shingles in sets], kind="stable")
    sets, groups = [sets[idx] for idx in order], groups[order]
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = _build_bitmaps(sets, bits=max(2 ** int(3 * sizes[-1]).bit_length(), 64))
    candidate_starts = np.searchsorted(100 * sizes, similarity.percent * sizes)
    for current, start in enumerate(candidate_starts):
        candidates = start + np.flatnonzero(groups[start:current] != groups[current])
        if not len(candidates):
            continue
        hamming_distances = np.bitwise_count(
            bitmaps[candidates] ^ bitmaps[current]
        ).sum(axis=1, dtype=np.int64)
        total_sizes = sizes[candidates] + sizes[current]
        passes_filter = similarity.links(
            (total_sizes - hamming_distances) // 2, total_sizes
        )
        candidates = candidates[passes_filter][
            np.argsort(hamming_distances[passes_filter])
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            overlap = _intersection_size(sets[current], sets[candidate])
            if similarity.links(overlap, sizes[current] + sizes[candidate]):
                yield order[candidate], order[current], overlap
                if spanning_forest:
                    groups[groups == groups[current]] = groups[candidate]
                    candidates = candidates[groups[candidates] != groups[current]]


def _build_bitmaps(sets: Sequence[np.ndarray], bits: int) -> np.ndarray:
    bit_matrix = np.zeros((len(sets), bits), bool)
    for row, shingles in zip(bit_matrix, sets):
        row[shingles.view(np.int64) & (bits - 1)] = True
    return np.packbits(bit_matrix, axis=1).view(np.uint64)


def _intersection_size(larger: np.ndarray, smaller: np.ndarray) -> int:
    return np.count_nonzero(
        larger.take(np.searchsorted(larger, smaller), mode="clip") == smaller
    )
