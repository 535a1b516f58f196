"""Toxic span tagger: tokenisation, feature extraction, training and batch inference.

Labels are usually document-level. Token labels are then derived from *cues*: words, prefixes and
suffixes that are many times more frequent in toxic documents than in clean ones. In a toxic
document, tokens with a cue are labelled toxic. All others are labelled clean, so the conditional
random field (CRF) also learns the harmless words that only resemble toxic ones.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hemoline.llm import arrays, crf
from hemoline.llm.batches import iter_chunk_slices
from hemoline.llm.words import Words

_PREFIX_BYTES = range(3, 13)
_SUFFIX_BYTES = (6, 8)
# UTF-8 lead byte and sequence length of Latin-1 punctuation, general punctuation and emoji.
_SYMBOL_BYTE_LENGTHS = {0xC2: 2, 0xE2: 3, 0xF0: 4}
_BLOCK_TOKENS, _PLAIN_BLOCKS = 8, 8000


@dataclass(frozen=True)
class TaggerSettings:
    """Cue selection thresholds and regularisation strength (``penalty``).

    A cue must be at least ``cue_lift`` times as frequent in toxic documents, occur in at least
    ``cue_docs`` of them and have a log-likelihood ratio of at least ``cue_evidence``.
    """

    cue_lift: float = 20.0
    cue_docs: int = 2
    cue_evidence: float = 10.0
    penalty: float = 0.1


@dataclass(frozen=True)
class Tokens:
    """The alphanumeric tokens of a batch, their vocabulary ids (``kinds``) and features per id."""

    words: Words
    text_offsets: np.ndarray
    kinds: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenise texts, which must be valid UTF-8."""
        data, offsets = arrays.from_binary(texts)
        is_word_byte = np.array(
            [code > 127 or chr(code).isalnum() for code in range(256)]
        )
        in_word = is_word_byte.take(data)
        for lead_byte, length in _SYMBOL_BYTE_LENGTHS.items():
            in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
                False
            )
        words = Words.find(data, offsets, in_word)
        word_ids, vocabulary = words.dictionary()
        return cls(
            words,
            offsets,
            word_ids,
            _features(pc.utf8_lower(vocabulary.cast(pa.string()))),
        )

    @property
    def linked(self) -> np.ndarray:
        """Mask of tokens that have a preceding token in the same text."""
        has_previous = np.ones(len(self.kinds) + 1, bool)
        has_previous[self.words.offsets] = False
        return has_previous[:-1]

    def characters(
        self, byte_offsets: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in the batch to character offsets within the given documents."""
        continuations = np.flatnonzero(self.words.data & 0xC0 == 0x80)
        bounds = np.array([self.text_offsets[doc_indices], byte_offsets])
        return np.diff(bounds - np.searchsorted(continuations, bounds), axis=0)[0]


@dataclass(frozen=True)
class ToxicTagger:
    """A trained CRF and the ``calibration`` that maps its marginals to document scores."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    stay: float
    calibration: np.ndarray

    def tag(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Predict each text's ``score``, expected ``toxic_tokens`` count and ``toxic_spans``."""
        tokens, marginals = self._marginals(texts)
        words = tokens.words
        span_starts, span_ends = arrays.runs(marginals.tagged >= 0.5, words.offsets)
        doc_indices = arrays.find_row_indices(words.offsets, span_starts)
        lengths = span_ends - span_starts
        probabilities = marginals.tagged[arrays.concat_ranges(span_starts, lengths)]
        spans = arrays.to_struct_array(
            start=tokens.characters(words.starts[span_starts], doc_indices),
            end=tokens.characters(words.ends[span_ends - 1], doc_indices),
            probability=arrays.row_sums(
                probabilities, arrays.lengths_to_offsets(lengths)
            )
            / lengths,
        )
        return {
            "score": _sigmoid(
                (_calibration_features(marginals, words) * self.calibration).sum(axis=1)
            ),
            "toxic_tokens": arrays.row_sums(marginals.tagged, words.offsets),
            "toxic_spans": arrays.to_lists(
                spans, np.searchsorted(span_starts, words.offsets)
            ),
        }

    def calibrated(
        self, texts: pa.Array, is_toxic: np.ndarray, sample_weights: np.ndarray
    ) -> ToxicTagger:
        """Refit the calibration by logistic regression, regularised towards its current values."""
        predictions = (
            self._marginals(texts[chunk_slice])
            for chunk_slice in iter_chunk_slices(texts)
        )
        features = np.concatenate(
            [
                _calibration_features(marginals, tokens.words)
                for tokens, marginals in predictions
            ]
        )

        def loss_and_gradient(calibration: np.ndarray) -> tuple[float, np.ndarray]:
            logits = features @ calibration
            delta = calibration - self.calibration
            loss = (
                sample_weights @ (np.logaddexp(0, logits) - is_toxic * logits)
                + delta @ delta / 2
            )
            return (
                loss,
                (sample_weights * (_sigmoid(logits) - is_toxic)) @ features + delta,
            )

        return replace(
            self, calibration=crf.minimize_lbfgs(loss_and_gradient, self.calibration)
        )

    def _marginals(self, texts: pa.Array) -> tuple[Tokens, crf.Marginals]:
        tokens = Tokens.of(texts)
        feature_ids = pc.index_in(
            tokens.features.ravel(), pa.array(self.features)
        ).fill_null(-1)
        weights = np.append(self.weights, 0)[feature_ids.to_numpy()].reshape(
            tokens.features.shape
        )
        scores = (weights.sum(axis=1) + self.bias)[tokens.kinds]
        return tokens, crf.forward_backward(scores, self.stay, tokens.linked)


def fit_tagger(
    texts: pa.Array,
    is_toxic: np.ndarray,
    spans: pa.Array,
    sample_weights: np.ndarray,
    settings: TaggerSettings = TaggerSettings(),
) -> ToxicTagger:
    """Train on labelled texts; ``sample_weights`` is the number of documents each represents.

    When a text's character ``spans`` are not null, they label its tokens instead of the cues.
    If no token is labelled toxic, the returned tagger predicts no spans.
    """
    untrained = ToxicTagger(
        np.zeros(0, np.uint64), np.zeros(0), -40.0, 0.0, np.array([1.0, 0, 0, 0])
    )
    tokens = Tokens.of(texts)
    doc_indices = arrays.lengths_to_row_indices(tokens.words.counts)
    has_cue = _has_cue(tokens, is_toxic[doc_indices], settings)
    is_annotated = spans.is_valid().to_numpy(zero_copy_only=False)
    token_labels = np.where(
        is_annotated[doc_indices],
        _in_spans(tokens, spans),
        has_cue & is_toxic[doc_indices],
    )
    if not token_labels.any():
        return untrained

    sampled_indices, has_previous, token_weights = _sample_training_blocks(
        tokens, has_cue | token_labels
    )
    word_ids, inverse_indices = np.unique(
        tokens.kinds[sampled_indices], return_inverse=True
    )
    features = np.union1d(np.uint64([0]), tokens.features[word_ids])
    weights, bias, transition_weight = crf.fit(
        np.searchsorted(features, tokens.features[word_ids]),
        inverse_indices,
        token_labels[sampled_indices],
        has_previous,
        token_weights * sample_weights[doc_indices[sampled_indices]],
        settings.penalty,
    )
    feature_mask = np.abs(weights) > 0.01
    tagger = replace(
        untrained,
        features=features[feature_mask],
        weights=weights[feature_mask],
        bias=bias,
        stay=transition_weight,
    )
    return tagger.calibrated(texts, is_toxic, sample_weights)


def _features(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's length, text, prefixes and suffixes; affixes longer than the word are 0."""
    data, offsets = arrays.from_binary(vocabulary)
    starts = offsets[:-1]
    ends = offsets[1:]
    lengths = np.diff(offsets)
    chunks = arrays.sliding_uint64(data)
    first_chunk = chunks[starts]
    second_chunk = chunks[np.minimum(starts + 8, len(data))]
    columns = [
        np.minimum(lengths, 24).astype(np.uint64),
        Words(data, starts, ends, offsets).hashes(),
    ]
    for size in _PREFIX_BYTES:
        prefix_chunks = arrays.keep_leading_bytes(
            first_chunk, size
        ), arrays.keep_leading_bytes(second_chunk, max(size - 8, 0))
        columns.append(arrays.chain(*prefix_chunks))
    columns += [
        arrays.keep_leading_bytes(chunks[np.maximum(ends - size, 0)], size)
        for size in _SUFFIX_BYTES
    ]
    hashes = arrays.chain(
        np.column_stack(columns), np.arange(len(columns), dtype=np.uint64)
    )
    return hashes * (lengths[:, None] >= [0, 0, *_PREFIX_BYTES, *_SUFFIX_BYTES])


def _has_cue(
    tokens: Tokens, in_toxic_doc: np.ndarray, settings: TaggerSettings
) -> np.ndarray:
    """Return a mask of tokens that have a cue.

    Tokens are deduplicated by context, so copied text does not inflate the counts.
    """
    word_ids = tokens.kinds.astype(np.int64)
    doc_indices = arrays.lengths_to_row_indices(tokens.words.counts)
    context_hashes = (
        arrays.reduce_windows(arrays.mix(np.pad(word_ids, 1)), 3, arrays.chain)
        + in_toxic_doc
    )
    unique_indices = np.unique(context_hashes, return_index=True)[1]
    toxic_indices = unique_indices[in_toxic_doc[unique_indices]]
    clean_indices = unique_indices[~in_toxic_doc[unique_indices]]
    has_cue = np.zeros(len(tokens.features), bool)
    if not len(toxic_indices) or not len(clean_indices):
        return has_cue[word_ids]
    base_rate = len(toxic_indices) / len(unique_indices)
    for column in tokens.features.T[1:]:
        features, feature_ids = np.unique(column, return_inverse=True)
        toxic_counts, clean_counts = (
            np.bincount(feature_ids[word_ids[indices]], minlength=len(features))
            for indices in (toxic_indices, clean_indices)
        )
        feature_doc_pairs = np.sort(
            feature_ids[word_ids[toxic_indices]] << 32 | doc_indices[toxic_indices]
        )
        doc_counts = np.bincount(
            feature_doc_pairs[arrays.change_mask(feature_doc_pairs)] >> 32,
            minlength=len(features),
        )
        toxic_rate = (toxic_counts + 1e-9) / (toxic_counts + clean_counts + 2e-9)
        llr = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
            (1 - toxic_rate) / (1 - base_rate)
        )
        has_min_lift = (
            toxic_counts * (1 - base_rate)
            >= settings.cue_lift * clean_counts * base_rate
        )
        is_significant = (doc_counts >= settings.cue_docs) & (
            llr >= settings.cue_evidence
        )
        has_cue |= (has_min_lift & is_significant & (features > 0))[feature_ids]
    return has_cue[word_ids]


def _in_spans(tokens: Tokens, spans: pa.Array) -> np.ndarray:
    """Return a mask of tokens that overlap one of their text's spans."""
    flat_spans, offsets = arrays.from_lists(spans)
    span_starts, span_ends = (
        np.sort(
            arrays.lengths_to_row_indices(np.diff(offsets)) << 32 | bounds.to_numpy()
        )
        for bounds in flat_spans.flatten()
    )
    doc_indices = arrays.lengths_to_row_indices(tokens.words.counts)
    token_starts, token_ends = (
        doc_indices << 32 | tokens.characters(bounds, doc_indices)
        for bounds in (tokens.words.starts, tokens.words.ends)
    )
    return np.searchsorted(span_starts, token_ends) > np.searchsorted(
        span_ends, token_starts, side="right"
    )


def _sample_training_blocks(
    tokens: Tokens, is_informative: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select all blocks containing an informative token, plus a systematic sample of the rest.

    Returns the token indices, a mask of tokens with a predecessor in their block, and each token's
    sampling weight.
    """
    has_previous = arrays.concat_ranges(0, tokens.words.counts) % _BLOCK_TOKENS > 0
    block_ids = np.cumsum(~has_previous) - 1
    stride = block_ids[-1] // _PLAIN_BLOCKS + 1
    is_required = (np.bincount(block_ids, is_informative) > 0)[block_ids]
    sampled_indices = np.flatnonzero(is_required | (block_ids % stride == 0))
    return (
        sampled_indices,
        has_previous[sampled_indices],
        np.where(is_required[sampled_indices], 1, stride),
    )


def _calibration_features(marginals: crf.Marginals, words: Words) -> np.ndarray:
    """Build the calibration features for each text.

    These are the log odds of any toxic token, log counts of toxic and all tokens, and an intercept.
    The marginals are squared so that many small probabilities do not accumulate in a long text.
    """
    probabilities = np.minimum(marginals.tagged**2, 1 - 1e-12)
    log_prob_clean = arrays.row_sums(np.log1p(-probabilities), words.offsets)
    toxic_log_odds = np.log(np.expm1(np.clip(-log_prob_clean, 1e-9, 50)))
    expected_counts = arrays.row_sums(probabilities, words.offsets)
    return np.column_stack(
        [
            toxic_log_odds,
            *np.log1p([expected_counts, words.counts]),
            np.ones(len(expected_counts)),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
