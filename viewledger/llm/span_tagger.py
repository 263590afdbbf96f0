"""A linear-chain conditional random field (CRF) that tags spans using word shape features.

Labels follow the BIO scheme: 0 is outside any span, `2k + 1` begins a span of kind `k`, and
`2k + 2` continues it. Emission scores use the features of the word and of two words on each side.
Every word is scored, so context can identify a value whose shape was not seen in training.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viewledger.llm.linear_chain import Chains, best_labels
from viewledger.llm.word_shapes import WordShape, ShapedWords
from viewledger.llm.words import Words

_CONTEXT_OFFSETS = np.arange(-2, 3)

_FORBIDDEN_SCORE = -1e4

# Margin added to false-positive label scores during training (Gimpel and Smith, "Softmax-Margin
# CRFs", 2010). It favours precision, since real text has far fewer spans than the training data.
_MARGIN = 3.0

_STEPS, _LEARNING_RATE, _PENALTY = 80, 0.5, 0.1

# Updates use a moving average of the gradients, and the learning rate decays to zero, averaging
# `_LEARNING_RATE`. Otherwise the weights of common features would oscillate throughout training.
_MOMENTUM = 0.8


class Span(NamedTuple):
    """A text span with offsets in code points, end exclusive."""

    kind: str
    start: int
    end: int


@dataclass
class SpanTagger:
    """CRF tagger with emission weights `weights[offset, feature, label]`. Feature 0 is unknown."""

    kinds: list[str]
    features: dict[tuple[int, str], int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, texts: Sequence[str], spans: Sequence[Sequence[Span]]) -> SpanTagger:
        """Train with Adam to maximise the regularised conditional likelihood of `spans`."""
        words = Words(pa.array(texts, pa.string()))
        shaped = ShapedWords(words)
        kinds = sorted({span.kind for text_spans in spans for span in text_spans})
        labels = _spans_to_labels(words, texts, spans, kinds)
        label_count = 2 * len(kinds) + 1
        features = sorted(
            {feature for shape in shaped.shapes for feature in enumerate(shape)}
        )
        tagger = cls(
            kinds,
            features={feature: index for index, feature in enumerate(features, 1)},
            weights=np.zeros((len(_CONTEXT_OFFSETS), len(features) + 1, label_count)),
            transitions=np.where(
                _allowed_transitions(label_count), 0.0, _FORBIDDEN_SCORE
            ),
        )
        tagger._optimise(_ContextWindows(tagger, words, shaped), labels)
        return tagger

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans in the highest-scoring label sequence for each text."""
        words = Words(texts)
        shaped = ShapedWords(words)
        windows = _ContextWindows(self, words, shaped)
        emissions = windows.scorer(self.weights.astype(np.float32))
        labels = best_labels(windows.bounds, emissions, self.transitions)
        tagged = np.flatnonzero(labels)
        rows = np.searchsorted(words.bounds, tagged, "right") - 1
        labels = labels[tagged]
        kinds = (labels - 1) // 2
        is_boundary = np.ones(len(tagged) + 1, bool)
        is_discontinuous = (
            (np.diff(tagged) > 1) | (np.diff(rows) != 0) | (np.diff(kinds) != 0)
        )
        is_boundary[1:-1] = is_discontinuous | (labels[1:] % 2 == 1)

        utf8_continuations = np.flatnonzero((words.data & 0xC0) == 0x80)
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for first, last in zip(
            np.flatnonzero(is_boundary[:-1]), np.flatnonzero(is_boundary[1:])
        ):
            row = rows[first]
            (byte_start, _), (_, byte_end) = shaped.core(tagged[first]), shaped.core(
                tagged[last]
            )
            offsets = [words.text_bounds[row], byte_start, byte_end]
            base, start, end = (
                offsets - np.searchsorted(utf8_continuations, offsets)
            ).tolist()
            spans[row].append(Span(self.kinds[kinds[first]], start - base, end - base))
        return spans

    def _optimise(self, windows: _ContextWindows, labels: np.ndarray) -> None:
        chains = Chains(windows.bounds)
        params = (self.weights, self.transitions)
        observed_labels, observed_transitions = chains.observations(
            labels, len(self.transitions)
        )
        margins = _MARGIN * np.outer(labels == 0, np.arange(len(self.transitions)) > 0)
        second_moments = [np.zeros_like(param) for param in params]
        first_moments = [np.zeros_like(param) for param in params]
        for learning_rate in np.linspace(2 * _LEARNING_RATE, 0, _STEPS, endpoint=False):
            emissions = windows.scorer(self.weights)(slice(None)) + margins
            expected_labels, expected_transitions = chains.expectations(
                emissions, self.transitions
            )
            gradients = (
                windows.feature_sums(observed_labels - expected_labels),
                observed_transitions - expected_transitions,
            )
            for param, gradient, m, v in zip(
                params, gradients, first_moments, second_moments
            ):
                gradient -= _PENALTY * param
                m += (1 - _MOMENTUM) * (gradient - m)
                v *= _MOMENTUM
                v += gradient**2 + 1e-8
                param += learning_rate * m / np.sqrt(v)
            self.weights[:, 0] = 0


class _ContextWindows:
    """Context windows for all words. Each text with words is one chain, delimited by `bounds`."""

    def __init__(self, tagger: SpanTagger, words: Words, shaped: ShapedWords):
        self.bounds = np.unique(words.bounds)
        # Pad texts with a featureless shape so that windows never cross a text boundary.
        radius = _CONTEXT_OFFSETS[-1]
        pad_id = len(shaped.shapes)
        pad_positions = np.repeat(self.bounds, radius)
        padded = np.insert(shaped.places.astype(np.int32), pad_positions, pad_id)
        centres = np.flatnonzero(padded != pad_id)
        self._shapes = [padded[centres + offset] for offset in _CONTEXT_OFFSETS]
        feature_ids = [
            [tagger.features.get(key, 0) for key in enumerate(s)] for s in shaped.shapes
        ]
        self._features = np.array([*feature_ids, [0] * len(WordShape._fields)])
        self._feature_count = len(tagger.features) + 1

    def scorer(self, weights: np.ndarray) -> Callable[[slice | np.ndarray], np.ndarray]:
        """Return a function that maps word indices to per-label emission scores."""
        shape_scores = sum(weights[:, features] for features in self._features.T)
        pairs = list(zip(shape_scores, self._shapes))
        return lambda indices: sum(
            scores.take(shapes[indices], axis=0) for scores, shapes in pairs
        )

    def feature_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by context offset and feature (the transpose of scoring)."""
        sums = np.zeros((len(_CONTEXT_OFFSETS), self._feature_count, values.shape[1]))
        columns = np.ascontiguousarray(values.T)
        for offset_sums, shapes in zip(sums, self._shapes):
            shape_sums = [
                np.bincount(shapes, column, len(self._features)) for column in columns
            ]
            np.add.at(offset_sums, self._features, np.column_stack(shape_sums)[:, None])
        return sums


def _allowed_transitions(label_count: int) -> np.ndarray:
    """Return the mask of valid BIO transitions: an I label must follow a label of the same kind."""
    labels = np.arange(label_count)
    kinds = (labels + 1) // 2
    is_continuation = (labels > 0) & (labels % 2 == 0)
    return ~is_continuation | (kinds[:, None] == kinds)


def _spans_to_labels(
    words: Words,
    texts: Sequence[str],
    spans: Sequence[Sequence[Span]],
    kinds: list[str],
) -> np.ndarray:
    labels = np.zeros(len(words.starts), np.int64)
    for text_offset, text, text_spans in zip(words.text_bounds, texts, spans):
        for kind, start, end in text_spans:
            first = np.searchsorted(
                words.ends, text_offset + len(text[:start].encode()), "right"
            )
            stop = np.searchsorted(words.starts, text_offset + len(text[:end].encode()))
            labels[first:stop] = (
                2 * kinds.index(kind) + 1 + (np.arange(first, stop) > first)
            )
    return labels
