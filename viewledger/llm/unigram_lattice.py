"""Segmentation lattice over a byte-level vocabulary, with forward-backward inference.

Under a unigram model, a segmentation's probability is the product of its piece probabilities, and
a word's probability is the sum over its segmentations (Kudo, "Subword Regularization", 2018).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viewledger.llm.arrays import lengths_to_bounds, from_binary, bounds_to_row_indices

# Longer words are scored in consecutive parts of this size to avoid probability underflow.
PART_BYTES = 32


class PieceTrie:
    """A prefix trie of vocabulary pieces that supports vectorized traversal.

    Nodes are numbered breadth-first, with the root at 0. A bitmap has one bit per (node, byte)
    pair, set if that child exists. A child's id is the count of set bits up to and including its own.
    """

    def __init__(self, pieces: Sequence[bytes]):
        if len({piece for piece in pieces if len(piece) == 1}) < 256:
            raise ValueError("the vocabulary must have a piece for every single byte")
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        edges = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix],
            np.uint64,
        )
        self.size = len(pieces)
        self._children = np.zeros(len(nodes) * 4, np.uint64)
        np.bitwise_or.at(self._children, edges >> 6, 1 << (edges & 63))
        self._before = lengths_to_bounds(np.bitwise_count(self._children)).astype(
            np.int32
        )
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def piece_of_byte(self, byte: int) -> int:
        """Return the id of the single-byte piece for `byte`."""
        return int(self.piece_at[1 + byte])

    def step(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of `nodes` that have a child for their next byte, and the child ids."""
        slots = nodes * 4 + (next_bytes >> 6)
        shifted_bits = self._children[slots] << (63 - (next_bytes & 63))
        matched = np.flatnonzero(shifted_bits.view(np.int64) < 0)
        return matched, self._before[slots[matched]] + np.bitwise_count(
            shifted_bits[matched]
        )


class _Layer(NamedTuple):
    """The lattice edges that end at the same byte offset, and their end points."""

    points: slice
    parts: np.ndarray
    origins: np.ndarray
    pieces: np.ndarray


class Lattice:
    """A graph with an edge between two byte positions for each piece occurrence in `words`."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, bounds = from_binary(words)
        part_bounds = lengths_to_bounds(-(-np.diff(bounds) // PART_BYTES))
        word_ids = bounds_to_row_indices(part_bounds)
        starts = (
            bounds[word_ids]
            + (np.arange(len(word_ids)) - part_bounds[word_ids]) * PART_BYTES
        )
        lengths = np.minimum(bounds[word_ids + 1] - starts, PART_BYTES)
        # Sort longest first, so the parts active at any depth form a prefix of the array.
        order = np.argsort((PART_BYTES - lengths).astype(np.uint8), kind="stable")
        starts, lengths = starts[order], lengths[order]
        active_counts = np.bincount(lengths, minlength=1)[::-1].cumsum()[::-1]
        layer_bounds = lengths_to_bounds(active_counts)

        self._word_count = len(words)
        self._point_count = active_counts.sum()
        self._owners = word_ids[order]
        self._last_points = layer_bounds[lengths] + np.arange(len(lengths))
        self._layers: list[_Layer] = []
        parts = origins = nodes = np.empty(0, np.int32)
        for depth, count in enumerate(active_counts[1:]):
            continuing = np.flatnonzero(parts < count)
            active_parts = np.arange(count)
            parts = np.concatenate([parts[continuing], active_parts])
            origins = np.concatenate(
                [origins[continuing], layer_bounds[depth] + active_parts]
            )
            nodes = np.concatenate([nodes[continuing], np.zeros(count, np.int32)])
            matched, nodes = trie.step(nodes, data[starts[:count] + depth][parts])
            parts = parts[matched]
            origins = origins[matched]
            pieces = trie.piece_at[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            points = slice(layer_bounds[depth + 1], layer_bounds[depth + 2])
            self._layers.append(
                _Layer(points, parts[terminal], origins[terminal], pieces[terminal])
            )

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over its segmentations."""
        part_log_probs = np.log(self._forward(probabilities)[self._last_points])
        return np.bincount(self._owners, part_log_probs, minlength=self._word_count)

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by `word_counts`."""
        forward = self._forward(probabilities)
        backward = np.zeros(self._point_count)
        backward[self._last_points] = (
            word_counts[self._owners] / forward[self._last_points]
        )
        counts = np.zeros(len(probabilities))
        for layer in reversed(self._layers):
            outgoing = probabilities[layer.pieces] * backward[layer.points][layer.parts]
            backward[layer.origins] += outgoing
            np.add.at(counts, layer.pieces, forward[layer.origins] * outgoing)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.ones(self._point_count)
        for layer in self._layers:
            incoming = forward[layer.origins] * probabilities[layer.pieces]
            forward[layer.points] = np.bincount(layer.parts, incoming)
        return forward
