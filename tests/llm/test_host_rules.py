import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from hemoline.llm.host_rules import (
    extract_host,
    drop_low_quality,
    fit_beta_prior,
    evaluate_documents,
)
from hemoline.llm.queries import host_quality_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_measures(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_measures_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d x a bc d",
        "# $5 & <b>|100%*",
        "line\nline\n\n\n \n \nline \nline\r\nline",
        make_random_text(1, 49),
        make_random_text(1, 50),
        f"{make_random_text(2, 25)} {make_random_text(3, 50)} {make_random_text(2, 25)}",
        f"{make_random_text(2, 25)} {make_random_text(3, 49)} {make_random_text(2, 25)}",
        # Long enough to cause 32-bit hash collisions between distinct trigrams.
        f"{make_random_text(4, 300_000)} {make_random_text(4, 7)}",
    ]
    result_df = evaluate_documents(with_conflicting_columns(documents(spark, texts)))
    assert collect_sorted_rows(result_df, "doc_id", *MEASURES) == [
        (doc_id, *brute_force_measures(text)) for doc_id, text in enumerate(texts)
    ]


def test_drops_low_quality_host_but_keeps_small_sample_host(cramped_spark):
    source_counts = {f"good{n}.example": (38 - n % 5, 2 + n % 5) for n in range(30)}
    source_counts |= {
        "https://WWW.spam.example/page": (10, 90),
        "tiny.example": (1, 2),
        None: (1, 40),
    }
    pages = [
        (text, source)
        for source, (num_passing, num_failing) in source_counts.items()
        for text in [make_random_text(source or "", 60)] * num_passing
        + ["too short"] * num_failing
    ]
    docs = documents(
        cramped_spark, [(doc_id, *page) for doc_id, page in enumerate(pages)]
    )
    passing_df = evaluate_documents(docs).filter(~col("base_failed"))
    assert collect_sorted_rows(
        passing_df.filter(~col("kept")).groupBy("host").count()
    ) == [("spam.example", 10)]

    filtered_df = drop_low_quality(with_conflicting_columns(docs))
    assert filtered_df.columns == with_conflicting_columns(docs).columns
    assert dict(filtered_df.groupBy("source").count().collect()) == {
        source: num_passing
        for source, (num_passing, _) in source_counts.items()
        if "spam" not in (source or "")
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = make_df(
        spark, "host_docs bigint, host_failures bigint", zip(doc_counts, failures)
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


def test_extracts_normalized_host_from_url(spark):
    expected_hosts = {
        "HTTP://user:pw@www.Site.example:8080/a?b@c#d": "site.example",
        " site.example. ": "site.example",
        "//[::1]:80/": "[::1]",
        "src7": "src7",
        "": None,
        None: None,
    }
    urls_df = make_df(spark, "url string", [(url,) for url in expected_hosts])
    assert (
        dict(urls_df.select("url", extract_host(col("url"))).collect())
        == expected_hosts
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (1, make_random_text(1, 60), "a"),
        (1, make_random_text(1, 60), "a"),
        (None, make_random_text(2, 60), None),
        (1, None, "a"),
    ]
    result_df = evaluate_documents(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "kept") == [
        (None, True),
        (1, False),
        (1, True),
        (1, True),
    ]
    assert drop_low_quality(documents(spark, rows)).count() == 3
    assert evaluate_documents(documents(spark, [])).collect() == []


def test_query_on_sample_data(spark, small_data, sample_texts):
    expected = [
        (doc_id, *brute_force_measures(text))
        for doc_id, text in sorted(sample_texts.items())
    ]
    actual = collect_sorted_rows(
        host_quality_query(spark, small_data), "doc_id", *MEASURES, "kept"
    )
    assert actual == [(*row, not row[-1]) for row in expected]
