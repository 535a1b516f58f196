"""Pack documents into training sequences, splitting only those longer than a sequence.

Uses best-fit decreasing as in "Fewer Truncations Improve Language Modeling" (Ding et al., 2024).
Pieces are hash-partitioned into groups of many thousands, each a representative sample of the
corpus. Spark sorts each group by length and streams the pieces through the packer, which tracks
only the free space of open sequences. Packing groups independently costs about one partially
filled sequence per group.

Token ids are stored as little-endian uint32 bytes; read them with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from hemoline.llm import arrays
from hemoline.llm.batches import iter_chunk_slices
from hemoline.llm.corpus import text_or_empty
from hemoline.llm.tokenization import ENCODER_CHUNK_BYTES, load_encoder

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SEQUENCE_BITS = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    group_docs: int = 2**14,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and pack the ids into sequences of ``capacity``.

    Only documents longer than ``capacity`` are split, into full pieces and a remainder. Returns one
    row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (within the document),
    ``length``, ``ids``, ``sequence_id`` and ``offset`` (within the sequence, with no gaps). The
    result does not depend on the input partitioning.

    Null or empty text encodes to just ``end_id``. Duplicate rows and rows with a null id are packed
    like any others. Ties in length are broken by id. Other columns are dropped, and empty input
    returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    get_encoder = load_encoder(docs.sparkSession, tokenizer_path, special_as_text)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_chunk_slices(batch["text"], ENCODER_CHUNK_BYTES):
                token_ids, offsets = get_encoder().encode(
                    batch["text"][row_slice], end_id
                )
                yield _cut(batch["doc_id"][row_slice], token_ids, offsets, capacity)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    num_groups = max(math.ceil(docs.count() / group_docs), 1)
    group_id = pmod(xxhash64("doc_id", "piece", "ids"), lit(num_groups)).cast("int")
    return (
        texts.mapInArrow(encode_and_split, _PIECE_SCHEMA)
        .withColumn("group", group_id)
        .repartitionById(num_groups, "group")
        .sortWithinPartitions("group", desc("length"), "doc_id", "piece", "ids")
        .mapInArrow(
            partial(_pack_groups, capacity),
            f"{_PIECE_SCHEMA}, sequence_id long, offset long",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return pieces.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
    )


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by free space in a max segment tree."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 2 ** capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: defaultdict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence and return the sequence id and offset."""
        if self._largest[1] >= length:
            free_space = self._tightest(length)
            sequence_id = self._with_room[free_space].pop()
            self._refresh(free_space)
        else:
            sequence_id = self._opened
            free_space = self._capacity
            self._opened += 1
        if free_space > length:
            self._with_room[free_space - length].append(sequence_id)
            self._refresh(free_space - length)
        return sequence_id, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        tree = self._largest
        node = self._leaves + free_space
        value = free_space if self._with_room[free_space] else 0
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2


def _cut(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(offsets) // capacity)
    doc_indices = arrays.lengths_to_row_indices(piece_counts)
    piece_indices = arrays.concat_ranges(0, piece_counts)
    piece_offsets = np.append(
        offsets[doc_indices] + piece_indices * capacity, len(token_ids)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": arrays.to_binary(token_ids.astype("<u4"), piece_offsets),
        }
    )


def _pack_groups(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_group_id = packer = None
    for batch in batches:
        sequence_ids, offsets = [], []
        for group_id, length in zip(
            batch["group"].to_pylist(), batch["length"].to_pylist()
        ):
            if group_id != current_group_id:
                current_group_id = group_id
                packer = BestFitPacker(capacity)
            sequence_id, offset = packer.place(length)
            sequence_ids.append(group_id << _SEQUENCE_BITS | sequence_id)
            offsets.append(offset)
        yield (
            batch.drop_columns("group")
            .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
            .append_column("offset", pa.array(offsets, pa.int64()))
        )
