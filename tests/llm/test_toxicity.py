from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from hemoline.llm.corpus import read_table
from hemoline.llm.crf import forward_backward
from hemoline.llm.queries import toxicity_scores_query
from hemoline.llm.toxicity import drop_toxic, held_out, score_toxicity, train_tagger
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = (
    "doc_id bigint, toxic int, toxic_spans array<struct<start: long, end: long>>"
)
# These insults are made up for the tests.
INSULTS = ["grobnik", "snarfwit", "blorgan", "blorgek", "blorgus"]


def make_labelled_texts():
    return [
        f"{make_random_text(n, 30)} {INSULTS[n % 5] if n % 4 == 0 else 'friend'}, {make_random_text(-n, 30)}"
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (400, 0),
    ]
    docs = with_conflicting_columns(documents(spark, [*make_labelled_texts(), None]))
    return train_tagger(
        docs.union(docs), make_df(spark, LABELS_SCHEMA, labels), max_docs=300
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.floats(-9, 9), st.booleans()), min_size=1, max_size=8),
    st.floats(-9, 9),
)
def test_marginals_match_brute_force(tokens, transition_score):
    scores, linked = map(np.array, zip(*tokens))
    linked[0] = False
    tag_sequences = np.array(list(product([0, 1], repeat=len(scores))))
    tagged_pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * linked
    weights = np.exp(
        tag_sequences @ scores + transition_score * tagged_pairs.sum(axis=1)
    )
    actual = forward_backward(scores, transition_score, linked)
    assert actual.tagged == pytest.approx(weights @ tag_sequences / weights.sum())
    assert actual.both_tagged == pytest.approx(weights @ tagged_pairs / weights.sum())
    assert actual.log_partition.sum() == pytest.approx(np.log(weights.sum()))


def test_spans_give_character_offsets_of_toxic_text(spark, tagger):
    texts = [
        "Héllo 🙂 “Grobnik”, my friend",
        f"{make_random_text('long', 100_000)} {' '.join(INSULTS)}!",
    ]
    scored = score_toxicity(documents(spark, texts), tagger).orderBy("doc_id").collect()
    assert [
        [row.text[span.start : span.end] for span in row.toxic_spans] for row in scored
    ] == [
        ["Grobnik"],
        [" ".join(INSULTS)],
    ]
    assert all(row.score >= 0.7 for row in scored)


def test_drop_toxic_preserves_clean_edge_case_rows(spark, tagger):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_random_text(1, 50_000)),
        (70, "again"),
        (70, "again"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (None, "you snarfwit")])
    )
    assert collect_sorted_rows(drop_toxic(docs, tagger)) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, clean_rows))
    )
    assert score_toxicity(documents(spark, []), tagger).collect() == []


def test_training_on_only_toxic_documents_requires_span_labels(spark):
    texts = [f"dear grobnik {make_random_text(n, 20)}" for n in range(30)]
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, 1, [{"start": 5, "end": 12}]) for n in range(30)]
    )
    docs = documents(spark, texts)
    with_spans, without_spans = (
        train_tagger(docs, train_labels)
        for train_labels in (labels, labels.drop("toxic_spans"))
    )
    unseen_docs = documents(spark, ["a grobnik, dear"])
    assert [
        span[:2] for span in score_toxicity(unseen_docs, with_spans).first().toxic_spans
    ] == [(2, 9)]
    assert score_toxicity(unseen_docs, without_spans).first().score < 0.01


def test_held_out_accuracy_without_label_leakage(
    spark, small_data, sample_docs, tmp_path
):
    labels = read_table(spark, small_data, "labels")
    scores = toxicity_scores_query(spark, small_data)
    counts = (
        scores.filter("held_out")
        .join(labels, "doc_id")
        .groupBy("toxic", "predicted")
        .count()
    )
    confusion_matrix = {
        (toxic, predicted): count for toxic, predicted, count in counts.collect()
    }
    assert confusion_matrix[1, 1] >= 4 * confusion_matrix.get((1, 0), 0)
    assert confusion_matrix[0, 0] >= 49 * confusion_matrix.get((0, 1), 0)

    flipped_label = when(held_out(col("doc_id")), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    sample_docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    retrained_scores = toxicity_scores_query(spark, str(tmp_path))
    assert collect_sorted_rows(
        retrained_scores, "doc_id", "score"
    ) == collect_sorted_rows(scores, "doc_id", "score")
