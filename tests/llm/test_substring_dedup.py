from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from hemoline.llm.queries import repeated_passages_query
from hemoline.llm.substring_dedup import (
    CountMinConfig,
    remove_repeated_passages,
    find_candidate_repeats,
)
from tests.llm import corpora
from tests.llm.corpora import documents, make_random_text
from tests.support import collect_sorted_rows

SHARDED_SKETCH = CountMinConfig(shard_bytes=100_000, part_bytes=200_000)
OVERLOADED_SKETCH = CountMinConfig(depth=1, counters_per_window=0.01)


def brute_force_dedup(texts, width):
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    return [
        (
            len(words),
            sum(mask),
            corpora.mask_to_spans(mask),
            [word for word, is_removed in zip(words, mask) if not is_removed],
        )
        for words, mask in zip(
            tokenized, corpora.mark_repeated_windows(tokenized, width)
        )
    ]


@pytest.mark.parametrize("sketch", [CountMinConfig(), OVERLOADED_SKETCH])
def test_sketch_never_underestimates(sketch):
    hashes = np.random.default_rng(0).integers(0, 3000, 5000).astype(np.uint32)
    exact_counts = Counter(hashes)
    estimates = sketch.estimate(hashes, np.ones(len(hashes), np.uint32))
    assert all(
        estimate >= exact_counts[key] for key, estimate in zip(hashes, estimates)
    )


def test_sketch_has_low_false_positive_rate(spark):
    docs = documents(spark, [make_random_text(n, 1019) for n in range(100)])
    assert (
        find_candidate_repeats(docs, sketch=SHARDED_SKETCH).count() < 0.01 * 100 * 1000
    )


@pytest.mark.parametrize(
    "width, sketch, crowd",
    [(20, SHARDED_SKETCH, 1024), (20, OVERLOADED_SKETCH, 3), (1, CountMinConfig(), 10)],
)
def test_matches_brute_force(cramped_spark, width, sketch, crowd):
    texts = corpora.make_repetitive_texts()
    result = remove_repeated_passages(
        documents(cramped_spark, texts), width, sketch, crowd
    )
    actual = [
        (
            row.n_words,
            row.n_removed,
            list(map(tuple, row.removed_spans)),
            row.kept_text.encode().split(),
        )
        for row in result.orderBy("doc_id").collect()
    ]
    assert actual == brute_force_dedup(texts, width)


def test_preserves_whitespace_in_remaining_text(spark):
    passage = make_random_text(1, 20)
    docs = documents(
        spark, [f" {passage}\n", f"Title\n\n{passage}\nThe\tend\n", f"Intro {passage} "]
    )
    assert collect_sorted_rows(
        remove_repeated_passages(docs), "doc_id", "kept_text"
    ) == [
        (0, f" {passage}\n"),
        (1, "Title\n\nThe\tend\n"),
        (2, "Intro "),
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
    result = remove_repeated_passages(
        corpora.with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(result, "doc_id", "kept_text", "part") == [
        (*row, "mine")
        for row in [
            (None, ""),
            (None, ""),
            (-3, other_text),
            (5, ""),
            (5, text),
            (5, text),
        ]
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "too short"]])
def test_tables_without_windows(spark, texts):
    result = remove_repeated_passages(documents(spark, texts))
    assert collect_sorted_rows(result, "n_removed") == [(0,)] * len(texts)


def test_query_on_sample_data(spark, small_data, sample_texts):
    doc_ids = sorted(sample_texts)
    expected = brute_force_dedup([sample_texts[doc_id] for doc_id in doc_ids], 20)
    assert collect_sorted_rows(repeated_passages_query(spark, small_data)) == [
        (doc_id, n_words, n_removed, sha256(b" ".join(kept_words)).hexdigest())
        for doc_id, (n_words, n_removed, _, kept_words) in zip(doc_ids, expected)
    ]


def test_both_passes_reuse_one_text_shuffle(sample_docs):
    candidates = find_candidate_repeats(sample_docs, sketch=SHARDED_SKETCH)
    candidates.collect()
    plan = (
        candidates._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (plan.count("ReusedExchange"), plan.count("- Exchange")) == (1, 3)
