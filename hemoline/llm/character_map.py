"""Apply the normalisation rules, such as NFKC, stored in a SentencePiece model's compiled trie.

SentencePiece applies the longest matching rule at each character. The ``Precompiled`` normaliser in
``tokenizers`` replaces a whole grapheme using the shortest match, which drops combining marks and
the LF of CRLF. The rules are therefore applied here, before the text is passed to that library.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hemoline.llm import arrays
from hemoline.llm.batches import iter_chunk_slices

# Bit masks for the fields of a 32-bit double-array trie unit. Value units have the top bit set.
_LABEL = 0x800000FF
_HAS_VALUE = 0x100
_FAR = 0x200
_VALUE = 0x7FFFFFFF


@dataclass(frozen=True)
class CharacterMap:
    """A text normaliser that applies the ``compiled`` rules and preserves the ``kept`` strings.

    With no rules it is a no-op. Otherwise ``prefix`` is prepended to every non-empty input, even
    one that the rules delete entirely.
    """

    compiled: bytes
    kept: tuple[str, ...] = ()
    prefix: bytes = b""

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise ``texts``, treating nulls as empty."""
        if not self.compiled:
            return texts
        normalised = (
            text
            for chunk in iter_chunk_slices(texts)
            for text in self._rewrite(texts[chunk])
        )
        return pa.array(normalised, pa.binary())

    def _rewrite(self, texts: pa.Array) -> list[bytes]:
        data, offsets = arrays.from_binary(texts)
        source = data.tobytes()
        matches = self._longest_rules(data, offsets) | self._kept_strings(
            source, offsets
        )
        starts = np.sort(np.fromiter(matches, np.int64))
        starts_by_text = np.split(starts, np.searchsorted(starts, offsets[1:-1]))
        normalised = []
        for (cursor, end), match_starts in zip(
            pairwise(offsets.tolist()), starts_by_text
        ):
            parts = [self.prefix] if cursor < end else []
            for start in match_starts.tolist():
                if start >= cursor:
                    length, replacement = matches[start]
                    parts += source[cursor:start], replacement
                    cursor = start + length
            normalised.append(b"".join([*parts, source[cursor:end]]))
        return normalised

    def _longest_rules(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        """Return the length and replacement of each longest match, keyed by start offset.

        The trie traversal is vectorised over all character positions.
        """
        trie_size = int.from_bytes(self.compiled[:4], "little")
        units = np.frombuffer(self.compiled, "<u4", trie_size // 4, 4)
        replacements = self.compiled[4 + trie_size :]
        node_offsets = units >> 10 << ((units & _FAR) >> 6)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        remaining = offsets[arrays.find_row_indices(offsets, starts) + 1] - starts
        nodes = np.full(len(starts), node_offsets[0])
        depth = 0
        matches = {}
        while len(starts):
            byte, depth = data[starts + depth], depth + 1
            children = nodes ^ byte
            found = units[children] & _LABEL == byte
            nodes = children ^ node_offsets[children]
            is_terminal = found & (units[children] & _HAS_VALUE > 0)
            for start, value_offset in zip(
                starts[is_terminal].tolist(),
                (units[nodes[is_terminal]] & _VALUE).tolist(),
            ):
                matches[start] = (
                    depth,
                    replacements[value_offset : replacements.index(0, value_offset)],
                )
            active = found & (depth < remaining)
            starts = starts[active]
            remaining = remaining[active]
            nodes = nodes[active]
        return matches

    def _kept_strings(
        self, source: bytes, offsets: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        if not self.kept:
            return {}
        longest_first = sorted(
            (text.encode() for text in self.kept), key=len, reverse=True
        )
        pattern = re.compile(b"(?=(%b))" % b"|".join(map(re.escape, longest_first)))
        return {
            match.start(): (len(match[1]), match[1])
            for start, end in pairwise(offsets.tolist())
            for match in pattern.finditer(source, start, end)
        }
