"""SentencePiece encoding and decoding using ``tokenizers``, with an optional parity check."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hemoline.llm import arrays
from hemoline.llm.batches import (
    broadcast_cached_factory,
    iter_chunk_slices,
    with_arrow_columns,
)
from hemoline.llm.corpus import text_or_empty
from hemoline.llm.sentencepiece_model import PieceModel
from hemoline.llm.tokenization import (
    ENCODER_CHUNK_BYTES,
    broadcast_encoder,
    to_python_strings,
    set_tokenizer_threads,
)

_LIST_CHUNK_SIZE = 2**18


class SentencePieceCodec:
    """Encoder and decoder for a unigram or BPE ``.model`` file, which only the driver reads.

    Each Python worker encodes and decodes its batches on ``threads`` threads.
    """

    def __init__(self, spark: SparkSession, model_path: str, threads: int = 2) -> None:
        serialized = Path(model_path).read_bytes()
        model = PieceModel.parse(serialized)

        def load_decoder(tokenizer_json: str) -> Tokenizer:
            set_tokenizer_threads(threads)
            return Tokenizer.from_str(tokenizer_json)

        encoder_json = model.encoding_tokenizer().to_str()
        self._rules = model.rules
        self._encoder = broadcast_encoder(
            spark, encoder_json, model.cuts, threads=threads
        )
        self._decoder = broadcast_cached_factory(
            spark, model.decoding_tokenizer().to_str(), load_decoder
        )
        self._original = broadcast_cached_factory(
            spark, serialized, lambda proto: SentencePieceProcessor(model_proto=proto)
        )

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Encode each ``text`` in full, adding its token ``ids`` and their count, ``n_tokens``.

        With ``verify``, two flags are also added: ``same_ids`` if the ids match those from the
        ``sentencepiece`` library, and ``round_trip`` if decoding restores the text. The round trip
        fails if normalisation changes the text or the text contains the space marker U+2581.

        Null or empty text produces no ids. Control piece names are treated as ordinary text. All
        rows are preserved, and the new columns replace any with the same name.
        """
        rules, get_encoder = self._rules, self._encoder
        get_decoder = self._decoder
        get_reference = self._original

        def encode_batch(texts: pa.Array) -> dict:
            ids, offsets = get_encoder().encode(rules.apply(texts))
            columns = {
                "n_tokens": np.diff(offsets),
                "ids": arrays.to_lists(ids, offsets),
            }
            return (
                columns | _verify(texts, columns["ids"], get_reference(), get_decoder())
                if verify
                else columns
            )

        schema = (
            "n_tokens long, ids array<int>"
            + ", same_ids boolean, round_trip boolean" * verify
        )
        return with_arrow_columns(
            docs, encode_batch, [text_or_empty()], schema, ENCODER_CHUNK_BYTES
        )

    def decode(self, encoded: DataFrame, output_col: str = "text") -> DataFrame:
        """Decode each row's ``ids`` into ``output_col``, replacing that column if it exists.

        A null or empty array decodes to an empty string. Control pieces, null elements and
        out-of-vocabulary ids are skipped. Byte pieces that are not valid UTF-8 decode to U+FFFD.
        """
        get_decoder = self._decoder

        def decode_batch(id_lists: pa.Array) -> dict:
            ids, offsets = arrays.from_lists(id_lists)
            ids = ids.fill_null(-1).to_numpy()
            is_valid = (ids >= 0) & (ids < get_decoder().get_vocab_size())
            valid_ids = arrays.to_lists(
                ids[is_valid], arrays.lengths_to_offsets(is_valid)[offsets]
            )
            return {
                output_col: pa.array(
                    get_decoder().decode_batch(_to_python_lists(valid_ids)), pa.string()
                )
            }

        return with_arrow_columns(
            encoded,
            decode_batch,
            [col("ids")],
            f"`{output_col}` string",
            _LIST_CHUNK_SIZE,
        )


def _to_python_lists(id_lists: pa.Array) -> list[list[int]]:
    return [ids.tolist() for ids in id_lists.to_numpy(zero_copy_only=False)]


def _verify(
    texts: pa.Array,
    ids: pa.Array,
    reference: SentencePieceProcessor,
    decoder: Tokenizer,
) -> dict[str, pa.Array]:
    same_ids, round_trip = [], []
    for chunk in iter_chunk_slices(texts, _LIST_CHUNK_SIZE):
        chunk_texts = to_python_strings(texts[chunk])
        chunk_ids = _to_python_lists(ids[chunk])
        same_ids += map(
            list.__eq__, chunk_ids, reference.encode(chunk_texts, num_threads=1)
        )
        round_trip += map(str.__eq__, chunk_texts, decoder.decode_batch(chunk_ids))
    return {"same_ids": pa.array(same_ids), "round_trip": pa.array(round_trip)}
