import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hemoline.llm import tokenization
from hemoline.llm.tokenization import Encoder, detect_split_mode, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text

VOCABULARY_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
EDGE_CASE_TEXT = st.text(
    st.sampled_from("  \n\t\x1c\x7f\x85\xa0 　́'sSΣéÉЙß漢🙂1.<|>")
    | st.characters(codec="utf-8")
)


def definition(name):
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def both_encoders(name):
    return Encoder(definition(name), "keep_space"), Tokenizer.from_str(definition(name))


def assert_same_ids(encoder, reference, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_segmented_encoding_matches_reference_on_edge_cases(name):
    assert detect_split_mode(definition(name)) == "keep_space"
    assert_same_ids(*both_encoders(name), EDGE_CASE_TEXTS)


@pytest.mark.parametrize("name", VOCABULARY_FILES)
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT, max_size=4))
def test_segmented_encoding_matches_reference_on_arbitrary_text(name, texts):
    assert_same_ids(*both_encoders(name), texts)


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 8000)
    encoder = Encoder(definition(VOCABULARY_FILES[0]), "keep_space")
    for seed in (1, 2, 1, 2):
        assert_same_ids(
            encoder,
            both_encoders(VOCABULARY_FILES[0])[1],
            [make_random_text(seed, 500)],
        )


def test_unrecognized_tokenizer_disables_splitting():
    config = json.loads(definition(VOCABULARY_FILES[0]))
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "g a"},
        "content": "&",
    }
    modified_json = json.dumps(config)
    assert detect_split_mode(modified_json) == "none"
    assert_same_ids(
        Encoder(modified_json, "none"),
        Tokenizer.from_str(modified_json),
        EDGE_CASE_TEXTS,
    )


def test_special_tokens_can_be_encoded_as_text():
    encoder = Encoder(
        definition(VOCABULARY_FILES[0]), "keep_space", special_as_text=True
    )
    reference = Tokenizer.from_str(definition(VOCABULARY_FILES[0]))
    reference.encode_special_tokens = True
    assert_same_ids(encoder, reference, EDGE_CASE_TEXTS)


def test_invalid_utf8_is_decoded_as_replacement_characters():
    encoder, reference = both_encoders(VOCABULARY_FILES[0])
    # The invalid bytes are synthetic test data.
    ids, _ = encoder.encode(pa.array([b"one tw\x80o thr\xffee four"]))
    assert ids.tolist() == reference.encode("one tw\ufffdo thr\ufffdee four").ids
