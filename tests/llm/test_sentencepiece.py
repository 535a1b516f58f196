import random
import struct
from functools import cache
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from hemoline.llm.queries import sentencepiece_ids_query
from hemoline.llm.sentencepiece_codec import SentencePieceCodec
from hemoline.llm.sentencepiece_model import PieceType, PieceModel
from hemoline.llm.tokenization import Encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

FRAGMENTS = [
    "a",
    "b",
    "c",
    "ab",
    " ",
    " ",
    "   ",
    "\n",
    "é",
    "🙂",
    "<s>",
    "<0x41>",
    "[x]",
    "==",
    "...",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4
)
# Characters that the standard normalization rules replace, compose, delete or convert to spaces.
MAPPED_FRAGMENTS = [
    *"Ae\uff41\ufb01\xa0\u3000\xa8\u0301\u0323\u1100\u1161\x00\x01\u200b\t",
    "\r\n",
    "[Y]",
]
MAPPED_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS + MAPPED_FRAGMENTS), max_size=12).map("".join),
    max_size=8,
)
# Model type (1 unigram, 2 BPE), byte fallback, dummy prefix, removal of extra spaces.
VARIANTS = [(1, 1, 1, 1), (1, 0, 1, 0), (1, 1, 0, 0), (2, 0, 1, 1), (2, 1, 0, 1)]


def field(field_number, value):
    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def build_synthetic_model(
    model_type, byte_fallback, add_dummy_prefix, remove_extra_whitespaces, rule=None
):
    """Return a serialized SentencePiece model with a synthetic vocabulary and scores."""
    rng = random.Random(0)
    words = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abc", repeat=size)
    ]
    normal_pieces = [*"▁<>s0x41", *words, *(f"▁{word}" for word in words[:12])]
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        *((text, 0.0, PieceType.USER_DEFINED) for text in ("[x]", "[Y]")),
    ]
    normalizer_spec = (
        SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
        if rule
        else b""
    )
    pieces += [
        (f"<0x{code:02X}>", 0.0, PieceType.BYTE) for code in range(256 * byte_fallback)
    ]
    # Use multiples of a power of two so that scores sum identically in float32 and float64.
    pieces += [
        (text, -rng.randrange(2048, 9216) / 1024, PieceType.NORMAL)
        for text in normal_pieces
    ]
    return b"".join(
        [
            *(
                field(
                    1, field(1, text.encode()) + field(2, score) + field(3, piece_type)
                )
                for text, score, piece_type in pieces
            ),
            field(2, field(3, model_type) + field(35, byte_fallback)),
            field(
                3,
                normalizer_spec
                + field(3, add_dummy_prefix)
                + field(4, remove_extra_whitespaces),
            ),
        ]
    )


@cache
def backends(variant=None):
    pretrained_path = Path(resolve_tokenizer_path("piece_bpe_32k.model"))
    serialized = (
        build_synthetic_model(*variant) if variant else pretrained_path.read_bytes()
    )
    model = PieceModel.parse(serialized)
    encoder = Encoder(model.encoding_tokenizer().to_str(), model.cuts)
    return (
        lambda texts: encoder.encode(model.rules.apply(texts)),
        model.decoding_tokenizer(),
        SentencePieceProcessor(model_proto=serialized),
    )


def assert_parity(texts, variant=None):
    encode, decoder, reference = backends(variant)
    ids, offsets = encode(pa.array(texts, pa.string()))
    expected = [reference.encode(text) for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert decoder.decode_batch(expected) == [
        reference.decode(ids) or "" for ids in expected
    ]


@pytest.mark.parametrize("variant", [None, *VARIANTS])
@settings(deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_parity_with_reference_library(variant, texts):
    assert_parity(texts, variant)


@settings(deadline=None)
@given(
    st.lists(st.text(st.sampled_from(" ▁a") | st.characters(codec="utf-8")), max_size=4)
)
def test_parity_on_arbitrary_text(texts):
    assert_parity(texts)


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("variant", VARIANTS)
@settings(deadline=None)
@given(texts=MAPPED_TEXTS)
def test_parity_with_normalization_rules(variant, rule, texts):
    assert_parity(
        [*texts, "e", "\u0301", "\x01", "a\r\nb", "\uff41\u0301"], (*variant, rule)
    )


def test_normalization_rules_are_applied_in_spark_tasks(spark, tmp_path):
    path = tmp_path / "mapped.model"
    path.write_bytes(build_synthetic_model(*VARIANTS[0], "nmt_nfkc"))
    docs = documents(spark, [*EDGE_CASE_TEXTS, "".join(MAPPED_FRAGMENTS) * 5000])
    encoded = SentencePieceCodec(spark, str(path)).encode(docs, verify=True)
    assert collect_sorted_rows(encoded, "same_ids") == [(True,)] * docs.count()


def test_parity_on_repeated_characters_with_tied_merges():
    assert_parity(
        [
            f"a{char * count}{suffix}"
            for char in " -=*."
            for count in range(70)
            for suffix in ("", "b", "1")
        ]
    )


@pytest.mark.parametrize(
    "serialized", [b"", b"not a model", build_synthetic_model(3, 0, 1, 1)]
)
def test_rejects_invalid_or_unsupported_models(serialized):
    with pytest.raises(ValueError):
        PieceModel.parse(serialized)


def test_round_trip_of_edge_case_rows(spark):
    codec = SentencePieceCodec(spark, resolve_tokenizer_path("piece_bpe_32k.model"))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_random_text(1, 50_000)),
        (70, "a▁marker"),
        (70, "a▁marker"),
    ]
    encoded = codec.encode(
        with_conflicting_columns(documents(spark, rows)), verify=True
    )
    decoded = codec.decode(encoded, "decoded").collect()
    assert len(decoded) == len(rows)
    for row in decoded:
        assert row.same_ids and row.round_trip == (row.doc_id != 70)
        assert row.decoded == (row.text or "").replace("▁", " ")

    hello_ids = backends()[2].encode("hello")
    edge_case_ids = make_df(
        spark, "ids array<int>", [(None,), ([1, None, *hello_ids, -1, 99_999, 2],)]
    )
    assert collect_sorted_rows(codec.decode(edge_case_ids), "text") == [
        ("",),
        ("hello",),
    ]
    assert codec.encode(documents(spark, [])).collect() == []


def test_query_on_sample_data(spark, small_data, sample_texts):
    expected = {
        doc_id: backends()[2].encode(text)
        for doc_id, text in sorted(sample_texts.items())
    }
    assert collect_sorted_rows(sentencepiece_ids_query(spark, small_data)) == [
        (doc_id, len(ids), ids, True, True) for doc_id, ids in expected.items()
    ]
