"""Vectorized word tokenization, and fingerprints of words and n-grams."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from viewledger.llm.arrays import (
    ArrowColumn,
    factorize,
    from_binary,
    concat_ranges,
    to_binary,
)

# The golden-ratio increment and the two finalizer multipliers of SplitMix64.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINALIZER_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


class Words:
    """The words of `texts`, split on ASCII whitespace. Null texts have no words.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at word index `bounds[t]` and at byte
    offset `text_bounds[t]`.
    """

    def __init__(self, texts: ArrowColumn):
        self.data, self.text_bounds = from_binary(texts)
        in_word = np.pad(~_is_space(self.data), 1)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = ~(prev_in_word & next_in_word)
        is_boundary[self.text_bounds] = True
        self.starts = np.flatnonzero(next_in_word & is_boundary)
        self.ends = np.flatnonzero(prev_in_word & is_boundary)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def spelled(self, data: np.ndarray | None = None) -> pa.Array:
        """Return each word's bytes, or the same byte ranges of a translated buffer `data`."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = to_binary(self.data if data is None else data, offsets)
        return words_and_gaps.take(np.arange(0, len(offsets) - 1, 2))

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        distinct, indices = factorize(self.spelled())
        hashes = map(xxh3_64_intdigest, distinct.to_numpy(zero_copy_only=False))
        return np.fromiter(hashes, np.uint64, len(distinct))[indices]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))


def sequence_fingerprints(fingerprints: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `length` word fingerprints."""
    num_windows = max(len(fingerprints) - length + 1, 0)
    combined = fingerprints[:num_windows].copy()
    for offset in range(1, length):
        combined *= HASH_MULTIPLIER
        combined += fingerprints[offset : offset + num_windows]
    return mix_hashes(combined)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 30)) * _FINALIZER_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> 27)) * _FINALIZER_MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)


def split_keeping_whitespace(texts: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly where whitespace begins, returning the words and per-text bounds.

    Each word keeps its entire run of leading whitespace, including non-ASCII whitespace.
    """
    data, text_bounds = from_binary(texts)
    is_space = _is_space(data)
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    continues_run = (data[space_starts - 1] >= 0x80) & np.isin(
        data[space_starts - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_starts[~continues_run]] = is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return to_binary(data, offsets), np.searchsorted(offsets, text_bounds)


class WordCache:
    """An LRU cache for an expensive per-word function, since most words in a text repeat.

    When the cache exceeds `max_bytes`, the least recently used half is evicted.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 64 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._values = compute(self._words)
        self._last_used = np.empty(0, np.int32)
        self._calls = 0

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values for the distinct `words`, and each word's index into those values."""
        distinct, indices = factorize(words)
        # Probing a small hash table with all cached words is cheaper than building one from them.
        batch_indices = (
            pc.index_in(self._words, value_set=distinct).fill_null(-1).to_numpy()
        )
        hit_slots = np.flatnonzero(batch_indices >= 0)
        slots = np.full(len(distinct), -1)
        slots[batch_indices[hit_slots]] = hit_slots
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        self._add(distinct.take(misses))
        self._calls += 1
        self._last_used[slots] = self._calls
        values = self._values.take(slots)
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            self._forget_half()
        return values, indices

    def _add(self, words: pa.Array) -> None:
        self._values = pa.concat_arrays([self._values, self._compute(words)])
        self._words = pa.concat_arrays([self._words, words])
        self._last_used = np.pad(self._last_used, (0, len(words)))

    def _forget_half(self) -> None:
        recent_slots = np.sort(
            np.argsort(-self._last_used, kind="stable")[: len(self._words) // 2]
        )
        self._words, self._values = self._words.take(recent_slots), self._values.take(
            recent_slots
        )
        self._last_used = self._last_used[recent_slots]


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
