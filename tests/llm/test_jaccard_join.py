import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hemoline.llm import jaccard_join
from hemoline.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_class_pairs,
    find_near_duplicate_groups,
)
from hemoline.llm.queries import jaccard_groups_query
from hemoline.llm.shingle_sets import (
    BANDS,
    SimilarityConfig,
    build_shingle_sets,
    signatures,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def shingles(text, width):
    words = tuple((text or "").encode().lower().split())
    return {
        words[n : n + width] for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(texts, width, percent):
    """Return the shingle sets, the Jaccard similarity of each matching pair, and the component IDs."""
    shingle_sets = [shingles(text, width) for text in texts]
    similar_pairs = {
        (a, b): len(left & right) / len(left | right)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if 0 < percent * max(len(left), len(right)) <= 100 * min(len(left), len(right))
        and (100 + percent) * len(left & right) >= percent * (len(left) + len(right))
    }
    components = list(range(len(texts)))
    for pair in similar_pairs:
        low, high = sorted(components[node] for node in pair)
        components = [
            low if component == high else component for component in components
        ]
    return shingle_sets, similar_pairs, components


def make_near_duplicate_texts():
    """Generate edited copies above and below the threshold, chained edits and shared boilerplate."""
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "A", "a", "Two Words", "two\twords", "É", "é"]
    for seed, (length, num_copies) in enumerate(
        [(12, 6), (33, 12), (65, 20), (130, 90), (20_000, 3)]
    ):
        variants = [make_random_text(seed, length).split()]
        for _ in range(num_copies):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 100)):
                position = rng.randrange(len(words))
                words[position : position + rng.randint(0, 2)] = make_random_text(
                    rng.random(), rng.randint(0, 2)
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{make_random_text(f'own {n}', 5 + n)} {make_random_text('boilerplate', 90)}"
        for n in range(40)
    ]
    rng.shuffle(texts)
    return texts


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 700), st.integers(30, 99), st.floats(0, 1))
def test_sets_at_the_threshold_share_enough_signatures(
    overlap, percent, split_fraction
):
    similarity = SimilarityConfig(1, percent)
    distance = similarity.max_distance(overlap)
    words = make_random_text(split_fraction, overlap + distance).split()
    split_index = round(split_fraction * distance)
    values, offsets = build_shingle_sets(
        pa.array(
            [" ".join(words[split_index:]), " ".join(words[: overlap + split_index])]
        ),
        1,
    )
    keys, key_offsets = signatures(values, offsets, similarity)
    band = int(np.diff(offsets).max()).bit_length()
    common_keys = np.intersect1d(*np.split(keys, key_offsets[1:2]))
    assert not distance or (
        common_keys % BANDS == band
    ).sum() >= similarity.common_signatures(band)


@pytest.mark.parametrize("width, percent, chunk_docs", [(3, 90, 2), (5, 80, 512)])
def test_groups_match_brute_force(cramped_spark, width, percent, chunk_docs):
    texts = make_near_duplicate_texts()
    shingle_sets, _, components = brute_force_jaccard_join(texts, width, percent)
    groups = find_near_duplicate_groups(
        documents(cramped_spark, texts), SimilarityConfig(width, percent), chunk_docs
    )
    assert collect_sorted_rows(
        groups, "doc_id", "n_shingles", "component_id", "class_id", "is_first"
    ) == [
        (
            doc_id,
            len(shingle_set),
            component_id,
            shingle_sets.index(shingle_set) if shingle_set else doc_id,
            component_id == doc_id,
        )
        for doc_id, (shingle_set, component_id) in enumerate(
            zip(shingle_sets, components)
        )
    ]


def test_similar_pairs_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    shingle_sets, similar_pairs, _ = brute_force_jaccard_join(texts, 5, 80)
    assert collect_sorted_rows(
        find_similar_class_pairs(documents(spark, texts), chunk_docs=20)
    ) == [
        (a, b, jaccard)
        for (a, b), jaccard in similar_pairs.items()
        if (shingle_sets.index(shingle_sets[a]), shingle_sets.index(shingle_sets[b]))
        == (a, b)
    ]


def test_dedup_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    at_threshold = [make_random_text(1, 54), make_random_text(1, 44)]
    below_threshold = [make_random_text(2, 54), make_random_text(2, 43)]
    expected_rows = [
        (None, make_random_text(3, 9)),
        (1, at_threshold[0]),
        (1, below_threshold[0]),
        (3, below_threshold[1]),
        (4, None),
        (5, None),
    ]
    duplicate_rows = [
        (1, at_threshold[0]),
        (2, at_threshold[1]),
        (None, below_threshold[0]),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns and collect_sorted_rows(
        result, "doc_id", "text"
    ) == collect_sorted_rows(documents(spark, expected_rows), "doc_id", "text")


def test_query_on_sample_data(spark, small_data, sample_texts):
    doc_ids = sorted(sample_texts)
    shingle_sets, _, components = brute_force_jaccard_join(
        [sample_texts[doc_id] for doc_id in doc_ids], 3, 90
    )
    assert collect_sorted_rows(jaccard_groups_query(spark, small_data)) == [
        (doc_id, len(shingle_set), doc_ids[component])
        for doc_id, shingle_set, component in zip(doc_ids, shingle_sets, components)
    ]


def test_copies_connected_only_through_original_require_linear_work(spark, monkeypatch):
    def compare_spy(join, input_df, spanning):
        row_counts.append(input_df.count())
        return original_compare(join, input_df, spanning)

    def make_edited_copy(seed):
        edit_positions = random.Random(seed).sample(range(2, 198), 3)
        return " ".join(
            f"{seed}" if position in edit_positions else word
            for position, word in enumerate(words)
        )

    words = make_random_text("original", 200).split()
    row_counts = []
    original_compare = jaccard_join._JaccardJoin._compare
    monkeypatch.setattr(jaccard_join._JaccardJoin, "_compare", compare_spy)
    docs = documents(spark, [*map(make_edited_copy, range(1500)), " ".join(words)])
    groups = find_near_duplicate_groups(docs, SimilarityConfig(3, 90), chunk_docs=16)
    assert collect_sorted_rows(groups.select("component_id").distinct()) == [(0,)]
    assert sum(row_counts) < 20 * 1500
