"""Encode texts as token ids with the ``tokenizers`` library.

Most tokenizers never merge a word with the space after it. For those, texts are split at such
spaces, and only segments missing from the Python worker's cache are sent to the library. This gives
the same ids as encoding whole texts, at a fraction of the cost. Other tokenizers get whole texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from hemoline.llm import arrays
from hemoline.llm.batches import broadcast_cached_factory, iter_chunk_slices

# How a segment's leading space is handled. A tokenizer that adds a prefix space to each text
# restores the dropped one.
SplitMode = Literal["keep_space", "drop_space", "none"]

ENCODER_CHUNK_BYTES = 6 * 2**20
_LIBRARY_CHUNK_BYTES = 2**17
_LINE_BYTES = 2**10
_REMEMBERED_BYTES = 2**24
# No segment can contain this, because it would have been split before the space.
_SEPARATOR = "\x7f \x01"
_IDS_TYPE = pa.list_(pa.int32())

# How a byte-level vocabulary represents space, tab, line feed and carriage return.
_BYTE_LEVEL_WHITESPACE = "ĠĉĊč"
# That whitespace, printable ASCII, and UTF-8 for Latin-1 letters, Cyrillic and common ideographs.
_PLAIN_BYTES = (
    *b" \t\n\r",
    *range(0x21, 0x7F),
    *range(0x80, 0xC0),
    0xC3,
    0xD0,
    0xD1,
    *range(0xE4, 0xEA),
)

# Normalisers and split patterns whose output is unaffected by splitting the text before a space.
_WORDWISE_NORMALIZERS = (
    *({"type": name} for name in ("NFC", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes Arrow strings, with a size-bounded cache of token ids per segment."""

    def __init__(
        self, definition: str, cuts: SplitMode, special_as_text: bool = False
    ) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        self._token_bytes = _count_non_whitespace_bytes(
            self.tokenizer, json.loads(definition)
        )
        if cuts != "none":
            self.tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._cuts = cuts
        self._segments = pa.array([], pa.binary())
        self._ids = pa.array([], _IDS_TYPE)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and offsets, appending ``end_id`` to each text if given."""
        if self._cuts == "none":
            ids, offsets = arrays.from_lists(self._encode_each(texts.cast(pa.binary())))
        else:
            segments, text_offsets = self._cut(texts)
            ids, offsets = arrays.from_lists(self._look_up(segments))
            offsets = offsets[text_offsets]
        pa.default_memory_pool().release_unused()
        if end_id is None:
            return ids.to_numpy(), offsets
        return np.insert(ids.to_numpy(), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = arrays.from_binary(texts)
        is_nonempty = np.diff(offsets) > 0
        if self._cuts == "drop_space":
            data = np.insert(data, offsets[:-1][is_nonempty], 0x20)
            offsets = offsets + arrays.lengths_to_offsets(is_nonempty)
        is_segment_start = _spaces_after_words(data)
        is_segment_start[offsets[1:][is_nonempty] - 1] = False
        is_segment_start[offsets[:-1][is_nonempty]] = True
        segment_offsets = np.append(np.flatnonzero(is_segment_start), len(data))
        return arrays.to_binary(data, segment_offsets), np.searchsorted(
            segment_offsets, offsets
        )

    def _look_up(self, segments: pa.Array) -> pa.Array:
        encoded = segments.dictionary_encode()
        # Build the hash table from this batch and probe it with the cache, to keep the table small.
        match_indices = (
            pc.index_in(self._segments, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(
            len(cache_misses)
        )

        ids = pa.concat_arrays([self._ids, self._encode_segments(cache_misses)])
        if self._segments.nbytes + cache_misses.nbytes <= _REMEMBERED_BYTES:
            self._segments, self._ids = (
                pa.concat_arrays([self._segments, cache_misses]),
                ids,
            )
        return ids.take(cache_indices[encoded.indices.to_numpy()])

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        """Encode segments in concatenated batches, then split the token ids back per segment."""
        if self._cuts == "drop_space":
            segments = pc.binary_replace_slice(segments, 0, 1, b"")
        if self._token_bytes is None:
            return self._split_at_separators(segments)
        is_plain = _plain_word_mask(*arrays.from_binary(segments))
        encoded_groups = [
            self._split_by_bytes(segments.filter(is_plain)),
            self._split_at_separators(segments.filter(~is_plain)),
        ]
        return pa.concat_arrays(encoded_groups).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )

    def _split_at_separators(self, segments: pa.Array) -> pa.Array:
        ids = self._encode_joined(
            pc.binary_join_element_wise(segments, b"", _SEPARATOR.encode())
        )
        ends = np.flatnonzero(ids == self.tokenizer.token_to_id(_SEPARATOR))
        return arrays.to_lists(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _split_by_bytes(self, segments: pa.Array) -> pa.Array:
        """Encode plain segments, finding their boundaries by counting non-whitespace bytes.

        This is twice as fast as splitting at separators.
        """
        ids, (data, offsets) = self._encode_joined(segments), arrays.from_binary(
            segments
        )
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        input_offsets = arrays.lengths_to_offsets(data > 0x20)
        if token_offsets[-1] != input_offsets[-1]:
            return self._split_at_separators(segments)
        return arrays.to_lists(
            ids, np.searchsorted(token_offsets, input_offsets[offsets])
        )

    def _encode_joined(self, segments: pa.Array) -> np.ndarray:
        data, offsets = arrays.from_binary(segments)
        chunk_bounds = [
            0,
            *(
                chunk_slice.stop
                for chunk_slice in iter_chunk_slices(segments, _LINE_BYTES)
            ),
        ]
        return (
            self._encode_each(arrays.to_binary(data, offsets[chunk_bounds]))
            .flatten()
            .to_numpy()
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], _IDS_TYPE)]
        for chunk_slice in iter_chunk_slices(texts, _LIBRARY_CHUNK_BYTES):
            batch = self.tokenizer.encode_batch_fast(
                to_python_strings(texts[chunk_slice]), add_special_tokens=False
            )
            encoded.append(pa.array([encoding.ids for encoding in batch], _IDS_TYPE))
        return pa.concat_arrays(encoded)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def broadcast_encoder(
    spark: SparkSession,
    definition: str,
    cuts: SplitMode,
    special_as_text: bool = False,
    threads: int | None = None,
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer and return a factory that tasks call to get the worker's ``Encoder``.

    The encoder uses ``threads`` threads, which defaults to ``spark.task.cpus``.
    """
    threads = threads or int(spark.conf.get("spark.task.cpus", "1"))

    def build_encoder(broadcast_definition: str) -> Encoder:
        set_tokenizer_threads(threads)
        return Encoder(broadcast_definition, cuts, special_as_text)

    return broadcast_cached_factory(spark, definition, build_encoder)


def set_tokenizer_threads(threads: int) -> None:
    """Set the library's thread pool size. It starts once per process, on first parallel use."""
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"


def load_encoder(
    spark: SparkSession, tokenizer_path: str, special_as_text: bool = False
) -> Callable[[], Encoder]:
    """Load a ``tokenizer.json`` and call ``broadcast_encoder``. Only the driver needs the file.

    With ``special_as_text``, special tokens that appear in a text are encoded as ordinary text.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    return broadcast_encoder(
        spark, definition, detect_split_mode(definition), special_as_text
    )


def detect_split_mode(definition: str) -> SplitMode:
    """Return a tokenizer's split mode: ``"none"`` unless splitting is known safe for every step."""
    config = json.loads(definition)
    first_step, *remaining_steps = _get_stage_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{"type": None}]
    splits_words = (
        first_step["type"] in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")
        or (first_step["type"] == "ByteLevel" and first_step.get("use_regex", True))
        or (
            first_step.get("pattern", {}).get("Regex") in _WORDWISE_PATTERNS
            and (first_step["behavior"], first_step["invert"]) == ("Removed", True)
        )
    )
    is_splittable = (
        splits_words
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in _get_stage_steps(config["normalizer"], "normalizers")
        )
        and not any(
            token["rstrip"] or set(token["content"]) & set(_SEPARATOR)
            for token in config["added_tokens"]
        )
    )
    return "keep_space" if is_splittable else "none"


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _count_non_whitespace_bytes(
    tokenizer: Tokenizer, config: dict
) -> np.ndarray | None:
    """Count the non-whitespace bytes per token id of a byte-level BPE; None if unsupported."""
    model = config["model"]
    steps = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    is_byte_level = model.get("type") == "BPE" and any(
        step["type"] == "ByteLevel" for step in steps
    )
    if not is_byte_level or model.get("continuing_subword_prefix"):
        return None
    vocabulary = tokenizer.get_vocab()
    suffix = model.get("end_of_word_suffix") or ""
    byte_counts = np.zeros(max(vocabulary.values()) + 1, np.int32)
    for token, token_id in vocabulary.items():
        byte_counts[token_id] = sum(
            char not in _BYTE_LEVEL_WHITESPACE for char in token.removesuffix(suffix)
        )
    return byte_counts


def _plain_word_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of plain segments.

    These start with a space, end in a visible character and keep their byte length if normalised.
    """
    is_unsupported_byte = np.ones(256, bool)
    is_unsupported_byte[list(_PLAIN_BYTES)] = False
    has_word_boundaries = (data[offsets[:-1]] == 0x20) & (data[offsets[1:] - 1] > 0x20)
    return has_word_boundaries & ~arrays.row_sums(is_unsupported_byte[data], offsets)


def _spaces_after_words(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces whose preceding character cannot be any kind of whitespace.

    In UTF-8, non-ASCII whitespace starts with 0xC2, 0xE1, 0xE2 or 0xE3.
    """
    follows_non_whitespace = np.zeros(len(data), bool)
    follows_non_whitespace[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x80)
    follows_non_whitespace[2:] |= (data[:-2] > 0xC2) & (data[:-2] < 0xE0)
    follows_non_whitespace[3:] |= (data[:-3] == 0xE0) | (
        (data[:-3] > 0xE3) & (data[:-3] < 0xF0)
    )
    return follows_non_whitespace & (data == 0x20)
