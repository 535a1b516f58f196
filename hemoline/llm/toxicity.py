"""Train the toxic span tagger on a sample of labelled documents and score the full corpus."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    transform,
    xxhash64,
)

from hemoline.llm.batches import with_arrow_columns
from hemoline.llm.corpus import text_or_empty
from hemoline.llm.toxic_tagger import TaggerSettings, ToxicTagger, fit_tagger
from hemoline.runtime.workspace import scratch_space

THRESHOLD = 0.7
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_SCORE_SCHEMA = (
    "score double, toxic_tokens double, "
    "toxic_spans array<struct<start: long, end: long, probability: double>>"
)


def held_out(doc_id: Column) -> Column:
    """Return whether an id is in the evaluation holdout (a third of all ids). False for null."""
    return (crc32(doc_id.cast("string")) % 3).eqNullSafe(1)


def train_tagger(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 4000,
    max_bytes: int = 2**23,
    settings: TaggerSettings = TaggerSettings(),
) -> ToxicTagger:
    """Fit a tagger on untruncated texts from ``docs`` using ``labels`` (``doc_id``, ``toxic``).

    An optional ``toxic_spans`` column of character ``start`` and ``end`` offsets provides
    token-level labels. Documents are sampled by hash, up to ``max_docs`` documents and
    ``max_bytes`` of text, with a quarter of each limit allocated to toxic documents. Only this
    sample is collected to the driver.

    Labels with a null id, a null value or no matching document are ignored. Conflicting labels
    resolve to toxic, and texts are deduplicated. If either class is missing and there are no
    spans, the tagger detects nothing.
    """
    doc_labels = _aggregate_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    quotas = {True: max_docs // 4, False: max_docs - max_docs // 4}
    with scratch_space(docs.sparkSession) as scratch:
        doc_labels = scratch.store(doc_labels)
        class_counts = dict(doc_labels.groupBy("toxic").count().collect())
        sampled_labels = broadcast(
            _sample_by_label(doc_labels, xxhash64("doc_id"), quotas)
        )
        labelled = docs.select("doc_id", _valid_text().alias("text")).join(
            sampled_labels, "doc_id"
        )
        texts = scratch.store(labelled.drop("doc_id").distinct())
        sample = _limit_to_byte_budget(texts, quotas, max_bytes / max_docs).toArrow()

    sample = sample.sort_by([("text", "ascending"), ("toxic", "ascending")])
    texts, spans = (sample[name].combine_chunks() for name in ("text", "spans"))
    toxic = sample["toxic"].to_numpy().astype(bool)
    sample_counts = Counter(toxic)
    weights = np.array([class_counts[label] / sample_counts[label] for label in toxic])
    return fit_tagger(
        texts, toxic, spans, weights / weights.min(initial=np.inf), settings
    )


def score_toxicity(docs: DataFrame, tagger: ToxicTagger) -> DataFrame:
    """Add ``score`` (0 to 1), the expected number of ``toxic_tokens`` and the ``toxic_spans``.

    A span is a run of tokens, each with a toxicity probability above 0.5. It holds character
    ``start`` and ``end`` offsets and the mean ``probability``. Only ``text`` is read, without
    truncation. Null or empty text scores close to 0. All rows are returned, and existing columns
    with the same names are overwritten.
    """
    return with_arrow_columns(
        docs, tagger.tag, [_valid_text()], _SCORE_SCHEMA, portion=2**21
    )


def drop_toxic(
    docs: DataFrame, tagger: ToxicTagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), tagger)
    return scored.filter(col("score") < threshold).select("row.*")


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    """Return one row per labelled id, with ``toxic`` and its valid ``spans`` (or null)."""

    def is_valid_span(span: Column) -> Column:
        return span["start"].between(0, span["end"] - 1)

    spans = lit(None)
    if "toxic_spans" in labels.columns:
        valid_spans = F.filter("toxic_spans", is_valid_span)
        spans = transform(valid_spans, lambda span: struct(span["start"], span["end"]))
    toxic = F.max(col("toxic").cast("boolean")).alias("toxic")
    by_id = labels.filter(isnotnull("toxic")).groupBy("doc_id")
    return by_id.agg(toxic, F.max(spans.cast(_SPANS_TYPE)).alias("spans"))


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _sample_by_label(
    df: DataFrame, sort_key: Column, quotas: dict[bool, int]
) -> DataFrame:
    """Take a stratified sample, filling each label's quota in ascending ``sort_key`` order."""
    toxic, clean = (
        df.filter(col("toxic") == label).orderBy(sort_key).limit(quota)
        for label, quota in quotas.items()
    )
    return toxic.union(clean)


def _limit_to_byte_budget(
    texts: DataFrame, quotas: dict[bool, int], bytes_per_doc: float
) -> DataFrame:
    """Select whole texts in hash order within each label's byte budget, without collecting text."""
    row_hash = xxhash64("text", "toxic", "spans")
    sizes = texts.select(row_hash.alias("lot"), "toxic", octet_length("text"))
    budget = {label: quota * bytes_per_doc for label, quota in quotas.items()}
    selected = []
    for hash_value, label, size in sorted(
        _sample_by_label(sizes, col("lot"), quotas).collect()
    ):
        # Prevent a single large text from exhausting the remaining budget.
        if size <= budget[label] / 2:
            budget[label] -= size
            selected.append(hash_value)
    hashes = texts.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected, pa.int64())})
    )
    return texts.join(broadcast(hashes), row_hash == hashes["lot"], "left_semi")
