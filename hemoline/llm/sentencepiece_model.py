"""Parse a SentencePiece model file and convert it for the ``tokenizers`` library."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from hemoline.llm.character_map import CharacterMap
from hemoline.llm.tokenization import SplitMode

SPACE_MARKER = "▁"
_UNIGRAM, _BPE = 1, 2
# Protobuf wire types, and the byte sizes of the two fixed-width types.
_VARINT = 0
_LENGTH_PREFIXED = 2
_FIXED_BYTES = {1: 8, 5: 4}


class PieceType(IntEnum):
    """Piece types, numbered as in ``sentencepiece_model.proto``."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType

    @property
    def findable(self) -> str:
        """The vocabulary key: the piece's text, prefixed with a space if the piece is reserved.

        Normalised text contains no spaces, so it can never match a reserved piece.
        """
        is_reserved = self.kind in (
            PieceType.UNKNOWN,
            PieceType.CONTROL,
            PieceType.UNUSED,
        )
        return f" {self.text}" if is_reserved else self.text


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the encoding and decoding settings of a SentencePiece model."""

    pieces: list[Piece]
    unigram: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a ``ModelProto``. Raises ``ValueError`` unless it is a unigram or BPE model."""
        try:
            fields = list(_iter_proto_fields(serialized))
            pieces = [
                _parse_piece(dict(_iter_proto_fields(value)))
                for field_number, value in fields
                if field_number == 1
            ]
            trainer_spec, normalizer_spec = (
                dict(_iter_proto_fields(dict(fields).get(field_number, b"")))
                for field_number in (2, 3)
            )
        except (IndexError, KeyError, TypeError, struct.error) as error:
            raise ValueError("not a SentencePiece model") from error
        model_type = trainer_spec.get(3, _UNIGRAM)
        if not pieces or model_type not in (_UNIGRAM, _BPE):
            raise ValueError("not a unigram or BPE model")
        whitespace_as_suffix = trainer_spec.get(24)
        escape_whitespaces = normalizer_spec.get(5, 1)
        if whitespace_as_suffix or not escape_whitespaces:
            raise ValueError("only models that mark the start of words are supported")
        return cls(
            pieces=pieces,
            unigram=model_type == _UNIGRAM,
            byte_fallback=bool(trainer_spec.get(35)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer_spec.get(2, b""),
            add_dummy_prefix=bool(normalizer_spec.get(3, 1)),
            remove_extra_spaces=bool(normalizer_spec.get(4, 1)),
        )

    @property
    def cuts(self) -> SplitMode:
        """The split mode for input texts.

        Splitting on spaces is safe if the tokenizer restores each chunk's leading space marker
        and no piece spans a word boundary.
        """
        has_multiword_piece = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        return (
            "drop_space"
            if self._tokenizer_adds_prefix and not has_multiword_piece
            else "none"
        )

    @property
    def rules(self) -> CharacterMap:
        """The character map used for normalisation.

        If extra spaces are preserved, a text that normalises to empty keeps its dummy prefix.
        """
        adds_prefix = (
            self.character_map
            and self.add_dummy_prefix
            and not self.remove_extra_spaces
        )
        user_defined = tuple(self._texts(PieceType.USER_DEFINED))
        return CharacterMap(
            self.character_map, user_defined, b" " if adds_prefix else b""
        )

    def encoding_tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces the model's ids for text normalised by ``rules``."""
        user_defined = sorted(
            self._texts(PieceType.USER_DEFINED), key=len, reverse=True
        )
        tokenizer = Tokenizer(
            self._unigram()
            if self.unigram
            else self._bpe(whole_words=bool(user_defined))
        )
        tokenizer.normalizer = normalizers.Sequence(list(self._normalizers()))
        if user_defined:
            # Isolate user-defined pieces for whole-token lookup. Split literal byte piece names
            # such as "<0x00>" so that they do not match.
            patterns = "|".join(map(re.escape, user_defined)), r"\A<(?=0x\h\h>\z)"
            splits = [
                pre_tokenizers.Split(Regex(pattern), "isolated") for pattern in patterns
            ]
            tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splits)
        return tokenizer

    def decoding_tokenizer(self) -> Tokenizer:
        """Build a tokenizer whose ``decode`` matches the model's, skipping control pieces."""
        [unk_token] = self._texts(PieceType.UNKNOWN)
        surfaces = [
            self.unknown_surface if text == unk_token else text
            for text, _, _ in self.pieces
        ]
        tokenizer = Tokenizer(
            models.WordLevel({text: token_id for token_id, text in enumerate(surfaces)})
        )
        tokenizer.add_special_tokens(self._texts(PieceType.CONTROL))
        steps = [decoders.ByteFallback()] * self.byte_fallback + [decoders.Fuse()]
        if self.add_dummy_prefix or self.remove_extra_spaces:
            prefix_pattern = (
                rf"\A{SPACE_MARKER}+"
                if self.remove_extra_spaces
                else rf"\A{SPACE_MARKER}"
            )
            steps.append(decoders.Replace(Regex(prefix_pattern), ""))
        tokenizer.decoder = decoders.Sequence(
            [*steps, decoders.Replace(SPACE_MARKER, " ")]
        )
        return tokenizer

    @property
    def _tokenizer_adds_prefix(self) -> bool:
        return self.add_dummy_prefix and not self.rules.prefix

    def _texts(self, kind: PieceType) -> list[str]:
        return [piece.text for piece in self.pieces if piece.kind == kind]

    def _normalizers(self) -> Iterator[normalizers.Normalizer]:
        if self.remove_extra_spaces:
            yield normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
        if self._tokenizer_adds_prefix:
            yield normalizers.Prepend(SPACE_MARKER)
        yield normalizers.Replace(" ", SPACE_MARKER)

    def _unigram(self) -> models.Unigram:
        """Build the unigram model, penalising byte pieces so their literal names never match."""
        min_score = min(
            piece.score for piece in self.pieces if piece.kind == PieceType.NORMAL
        )
        byte_score = len("<0x00>") * min(min_score, 0) - 1
        vocabulary = [
            (
                piece.findable,
                byte_score if piece.kind == PieceType.BYTE else piece.score,
            )
            for piece in self.pieces
        ]
        unknown_id = [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)
        return models.Unigram(vocabulary, unknown_id, self.byte_fallback)

    def _bpe(self, whole_words: bool) -> models.BPE:
        """Build the BPE model, with a merge for every pair of pieces that forms another piece.

        Merges are ranked by the merged piece's score. On ties, such as in runs of spaces,
        SentencePiece takes the leftmost merge. Ranking longer left parts first has the same effect.
        """
        normal_pieces = set(self._texts(PieceType.NORMAL))
        merges = sorted(
            (-score, -split, text[:split], text[split:])
            for text, score, kind in self.pieces
            for split in range(1, len(text))
            if kind == PieceType.NORMAL
            and text[:split] in normal_pieces
            and text[split:] in normal_pieces
        )
        return models.BPE(
            {piece.findable: token_id for token_id, piece in enumerate(self.pieces)},
            [(left, right) for _, _, left, right in merges],
            unk_token=next(
                piece.findable
                for piece in self.pieces
                if piece.kind == PieceType.UNKNOWN
            ),
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=whole_words,
        )


def _parse_piece(fields: dict) -> Piece:
    [score] = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(fields[1].decode(), score, PieceType(fields.get(3, PieceType.NORMAL)))


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in (_VARINT, _LENGTH_PREFIXED):
            value, position = _read_varint(message, position)
        if wire_type != _VARINT:
            size = value if wire_type == _LENGTH_PREFIXED else _FIXED_BYTES[wire_type]
            [value] = struct.unpack_from(f"{size}s", message, position)
            position += size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
