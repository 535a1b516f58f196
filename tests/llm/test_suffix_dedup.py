from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hemoline.llm.queries import repeated_bytes_query
from hemoline.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes
from tests.llm import corpora
from tests.llm.corpora import documents, make_random_text
from tests.support import collect_sorted_rows


def brute_force_dedup(texts, width):
    encoded = [(text or "").encode() for text in texts]
    return [
        (
            len(data),
            sum(mask),
            corpora.mask_to_spans(mask),
            bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
        )
        for data, mask in zip(encoded, corpora.mark_repeated_windows(encoded, width))
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a" * 7, b"ab"])).map(b"".join),
    st.integers(1, 30),
)
def test_suffixes_are_sorted_and_grouped_by_prefix(data, depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    suffix_array, is_group_start = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, depth
    )
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(starts) and prefixes == sorted(prefixes)
    assert list(is_group_start) == [a != b for a, b in zip([None, *prefixes], prefixes)]


@pytest.mark.parametrize("width, crowd", [(100, 1024), (100, 3), (13, 10)])
def test_matches_brute_force(cramped_spark, width, crowd):
    texts = corpora.make_repetitive_texts()
    result = remove_repeated_bytes(
        documents(cramped_spark, texts), width, crowd
    ).orderBy("doc_id")
    actual = [
        (
            row.n_bytes,
            row.n_removed,
            list(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in result.collect()
    ]
    assert actual == brute_force_dedup(texts, width)


def test_keeps_repeat_one_byte_below_threshold(spark):
    text = make_random_text(1, 40).replace("é", "e")
    docs = documents(spark, [text, f"<{text[:99]}>", f"[{text[100:200]}]"])
    assert collect_sorted_rows(remove_repeated_bytes(docs), "doc_id", "kept_text")[
        1:
    ] == [
        (1, f"<{text[:99]}>"),
        (2, "[]"),
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = make_random_text(1, 40)
    other_text = make_random_text(2, 40)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (5, other_text),
        (-3, other_text),
        (None, None),
    ]
    result = remove_repeated_bytes(
        corpora.with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(result, "doc_id", "kept_text", "doc_hash", "`a.b`") == [
        (*row, "mine", "mine")
        for row in [
            (None, ""),
            (None, ""),
            (-3, other_text),
            (5, ""),
            (5, text),
            (5, text),
        ]
    ]


def test_empty_table(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_query_on_sample_data(spark, small_data, sample_texts):
    doc_ids = sorted(sample_texts)
    expected = brute_force_dedup([sample_texts[doc_id] for doc_id in doc_ids], 100)
    assert collect_sorted_rows(repeated_bytes_query(spark, small_data)) == [
        (doc_id, n_bytes, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, (n_bytes, n_removed, spans, kept_bytes) in zip(doc_ids, expected)
    ]
