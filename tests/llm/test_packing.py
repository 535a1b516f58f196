import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hemoline.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from hemoline.llm.queries import packed_pieces_query
from hemoline.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path("word_bpe_49k.json")


def brute_force_best_fit(lengths, capacity):
    """Return each piece's best-fit offset and the sequence count by scanning all open sequences."""
    sequence_lengths, offsets = [], []
    for length in lengths:
        offset = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if offset:
            sequence_lengths.remove(offset)
        sequence_lengths.append(offset + length)
        offsets.append(offset)
    return offsets, len(sequence_lengths)


def expected_pieces(tokenizer_path, rows, capacity):
    reference = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def assert_contiguous_sequences(pieces, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return sequence_lengths


@given(
    st.integers(1, 70).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_best_fit_packer_matches_brute_force(case):
    capacity, lengths = case
    packer = BestFitPacker(capacity)
    assert [packer.place(length)[1] for length in lengths] == brute_force_best_fit(
        lengths, capacity
    )[0]


def test_edge_case_rows_are_split_and_packed_without_token_loss(spark, vocabulary):
    boundary_rows = [(90, "a " * 63), (91, "a " * 64), (92, "a " * 127)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *boundary_rows,
        (50, make_random_text(1, 20_000)),
        *[(60, "again")] * 3,
        (None, "x"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    pieces = pack_documents(docs, vocabulary, end_id=1, capacity=64, group_docs=10)
    actual = pieces.select("doc_id", "piece", "start", "length", "ids").collect()
    assert Counter(map(tuple, actual)) == Counter(expected_pieces(vocabulary, rows, 64))
    assert_contiguous_sequences(pieces, 64)

    sequences = dict(assemble_sequences(pieces).select("sequence_id", "ids").collect())
    for piece in pieces.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_grouped_packing_is_near_optimal_and_independent_of_partitioning(
    sample_docs, vocabulary
):
    pieces, repartitioned_pieces = (
        pack_documents(docs, vocabulary, end_id=1, group_docs=250).drop("ids")
        for docs in (sample_docs, sample_docs.repartition(3))
    )
    sequence_lengths = assert_contiguous_sequences(pieces, 4096)
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 4096) + 4
    assert collect_sorted_rows(pieces) == collect_sorted_rows(repartitioned_pieces)


def test_empty_table(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, end_id=1).collect() == []


def test_query_on_sample_data(spark, small_data, sample_texts, vocabulary):
    pieces = packed_pieces_query(spark, small_data)
    expected = sorted(expected_pieces(vocabulary, sample_texts.items(), 4096))
    assert collect_sorted_rows(pieces, *pieces.columns[:5]) == [
        (*row, zlib.crc32(ids)) for *row, ids in expected
    ]
    lengths = sorted((row[3] for row in expected), reverse=True)
    assert (
        len(assert_contiguous_sequences(pieces, 4096))
        == brute_force_best_fit(lengths, 4096)[1]
    )
