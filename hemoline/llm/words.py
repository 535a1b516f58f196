"""Tokenise and hash a batch of texts without allocating a Python string per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hemoline.llm import arrays

# Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` holds text boundaries as word indices.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def find(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        word_mask: np.ndarray | None = None,
    ) -> Words:
        """Find runs of bytes set in ``word_mask`` (default: bytes not in ``WHITESPACE_CHARS``)."""
        if word_mask is None:
            word_mask = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = arrays.runs(word_mask, text_offsets)
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = arrays.sliding_uint64(self.data)
        lengths = self.ends - self.starts
        heads = arrays.keep_leading_bytes(chunks[self.starts], lengths)
        hashes = arrays.chain(lengths.astype(np.uint64), heads)

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        idx = np.repeat(long_words, tail_counts)
        offset = 8 * arrays.concat_ranges(1, tail_counts)
        tails = arrays.keep_leading_bytes(
            chunks[self.starts[idx] + offset], lengths[idx] - offset
        )
        tail_hashes = arrays.mix(arrays.mix(offset) + tails)
        hashes[long_words] += arrays.row_sums(
            tail_hashes, arrays.lengths_to_offsets(tail_counts)
        )
        return arrays.mix(hashes)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = self.data[arrays.span_mask(self.starts, self.ends, len(self.data))]
        return arrays.to_binary(
            word_bytes, arrays.lengths_to_offsets(self.ends - self.starts)
        )

    def dictionary(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the distinct words."""
        encoded = self.spellings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def window_starts(self, width: int) -> np.ndarray:
        """Return the first word index of every n-gram of ``width`` words within a single text."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )
