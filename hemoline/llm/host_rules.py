"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail the rules, all of its documents are rejected. Each host's failure
rate is first shrunk towards the mean across hosts using a beta prior fitted to the corpus, so a
small site is not rejected over two bad pages. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    btrim,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
)

from hemoline.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    join_document_results,
    text_or_empty,
)
from hemoline.llm.words import WHITESPACE_CHARS
from hemoline.operators.joins import join_counted
from hemoline.runtime.workspace import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WORDS = 3
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/:?#]*)"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents and hosts.

    The prior's effective sample size is clamped between ``min_prior_docs`` and ``max_prior_docs``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure_rate: float = 0.5
    min_prior_docs: float = 2.0
    max_prior_docs: float = 1000.0


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_column: str = "source"
) -> DataFrame:
    """Compute quality metrics for each row of ``docs`` and flag whether to keep it.

    Returns ``doc_id``, the ``DOC_KEY``, ``host``, the metrics from ``_compute_text_metrics``,
    ``base_failed``, the host's ``host_docs``, ``host_failures``, smoothed ``host_failure_rate`` and
    ``host_rejected``, and ``kept``.

    ``host_column`` holds a URL or a hostname. Rows without a host are evaluated on text alone.
    Null or empty text has no words and fails. Duplicate rows and rows with a null id are each
    counted and returned. Other columns are ignored. Empty input returns no rows.
    """
    texts = docs.select(
        "doc_id",
        *doc_key_columns(),
        extract_host(col(host_column)).alias("host"),
        text_or_empty().alias("text"),
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    fails_rules = (col("n_words") < rules.min_words) | is_repetitive
    doc_metrics = materialize(
        _compute_text_metrics(texts).withColumn("base_failed", fails_rules)
    )
    host_stats = evaluate_hosts(doc_metrics, rules)
    return (
        join_counted(doc_metrics, host_stats, "host", "host_docs", how="left")
        .select(*doc_metrics.columns, *host_stats.drop("host").columns)
        .fillna({"host_rejected": False})
        .withColumn("kept", ~col("base_failed") & ~col("host_rejected"))
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_column: str = "source"
) -> DataFrame:
    """Drop every document that has at least one row rejected by ``evaluate_documents``."""
    rejected = evaluate_documents(docs, rules, host_column).filter(~col("kept"))
    return join_document_results(
        docs, materialize(rejected.select(*DOC_KEY).distinct()), "left_anti"
    )


def evaluate_hosts(
    doc_metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``base_failed`` into a smoothed failure rate and rejection flag per ``host``."""
    host_stats = materialize(
        doc_metrics.filter(isnotnull("host"))
        .groupBy("host")
        .agg(
            F.count("*").alias("host_docs"),
            count_if("base_failed").alias("host_failures"),
        )
    )
    alpha, beta = fit_beta_prior(host_stats, rules)
    smoothed_rate = (col("host_failures") + alpha) / (col("host_docs") + alpha + beta)
    return host_stats.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def fit_beta_prior(
    host_stats: DataFrame, rules: QualityRules = QualityRules()
) -> tuple[float, float]:
    """Estimate alpha and beta of the prior on host failure rates by the method of moments.

    Hosts are weighted equally so that the largest cannot dominate the prior. Sampling variance due
    to small document counts is subtracted from the observed variance.
    """
    rate = col("host_failures") / col("host_docs")
    moments = host_stats.agg(
        avg(rate), var_pop(rate), avg(1 / col("host_docs"))
    ).first()
    mean, variance, sampling_factor = (moment or 0.0 for moment in moments)
    between_host_variance = variance - mean * (1 - mean) * sampling_factor
    prior_strength = rules.max_prior_docs
    if between_host_variance > 0 and sampling_factor < 1:
        prior_strength = min(
            mean * (1 - mean) * (1 - sampling_factor) / between_host_variance - 1,
            prior_strength,
        )
    prior_strength = max(prior_strength, rules.min_prior_docs)
    return mean * prior_strength, (1 - mean) * prior_strength


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL or hostname, without ``www.``; null if missing."""
    host = btrim(regexp_extract(lower(url.cast("string")), _HOST_PATTERN, 1), lit(". "))
    return nullif(host, lit(""))


def _compute_text_metrics(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with five count columns.

    These are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``,
    the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the words covered by
    trigrams that occur more than once.

    Trigrams are first sorted as longs, with the hash in the high bits and the position in the low
    bits. Only those that share a hash are then sorted by text, so collisions do not affect results.
    """
    words, lines = col("words"), col("lines")

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WORDS)]

    def encode_ngram_key(_: Column, start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def decode_ngram_key(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def get_word_positions(ngram: Column) -> Column:
        return sequence(ngram["start"], ngram["start"] + (_REPEAT_WORDS - 1))

    start_words = F.slice(words, 1, greatest(size(words) - (_REPEAT_WORDS - 1), lit(0)))
    candidate_keys = _filter_adjacent_duplicates(
        col("hashed"), lambda key: shiftright(key, 32)
    )
    repeated_ngrams = _filter_adjacent_duplicates(
        col("suspects"), lambda ngram: ngram["words"]
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count("text", lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
    }
    num_repeat_words = size(
        array_distinct(flatten(transform(repeated_ngrams, get_word_positions)))
    )
    return (
        texts.withColumn(
            "words", array_remove(split("text", f"[{WHITESPACE_CHARS}]"), "")
        )
        .withColumn(
            "lines",
            F.filter(split("text", "\n"), lambda x: x.rlike(f"[^{WHITESPACE_CHARS}]")),
        )
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumn("hashed", sort_array(transform(start_words, encode_ngram_key)))
        .withColumn("suspects", sort_array(transform(candidate_keys, decode_ngram_key)))
        .withColumn("n_repeat_words", num_repeat_words.cast("long"))
        .drop("text", "words", "lines", "hashed", "suspects")
    )


def _filter_adjacent_duplicates(
    sorted_array: Column, key_fn: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(item: Column, index: Column) -> Column:
        prev_key, next_key = (
            key_fn(get(sorted_array, index + offset)) for offset in (-1, 1)
        )
        return (prev_key == key_fn(item)) | (next_key == key_fn(item))

    return F.filter(sorted_array, has_adjacent_duplicate)
