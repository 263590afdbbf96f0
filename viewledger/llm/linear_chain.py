"""Batched inference for linear-chain conditional random fields (Lafferty et al., 2001).

The score of a label sequence is the sum of its `emissions[token, label]` and
`transitions[from, to]`. Label 0 is the implicit start and end state of every chain.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from viewledger.llm.arrays import run_bounds

# Score tokens in blocks of this size so that their emissions stay in the CPU cache.
_BLOCK_TOKENS = 4096

# Margin added to upper bounds to cover accumulated rounding error.
_ROUNDING_TOLERANCE = 1e-3


class Chains:
    """A batch of non-empty token sequences delimited by `bounds`.

    Sequences are sorted longest first, so each time step is one array operation without padding.
    """

    def __init__(self, bounds: np.ndarray):
        lengths = np.diff(bounds)
        self._firsts = bounds[:-1]
        self._lasts = bounds[1:] - 1
        sorted_starts = self._firsts[np.argsort(-lengths, kind="stable")]
        batch_sizes = np.bincount(lengths, minlength=1)[::-1].cumsum()[::-1][2:]
        self._steps = [
            sorted_starts[:count] + step for step, count in enumerate(batch_sizes, 1)
        ]

    def viterbi(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return each token's label on the highest-scoring path of its chain."""
        scores = emissions.copy()
        scores[self._firsts] += transitions[0]
        for tokens in self._steps:
            scores[tokens] += (scores[tokens - 1][:, :, None] + transitions).max(axis=1)
        labels = np.zeros(len(emissions), np.int64)
        labels[self._lasts] = (scores[self._lasts] + transitions[:, 0]).argmax(axis=1)
        for tokens in reversed(self._steps):
            labels[tokens - 1] = (
                scores[tokens - 1] + transitions.T[labels[tokens]]
            ).argmax(axis=1)
        return labels

    def expectations(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute label marginals and expected transition counts with forward-backward."""
        emit_exp = np.exp(emissions - emissions.max(axis=1)[:, None])
        trans_exp = np.exp(transitions)
        forward = np.empty_like(emit_exp)
        backward = np.empty_like(emit_exp)
        forward[self._firsts] = _normalize_rows(emit_exp[self._firsts] * trans_exp[0])
        for tokens in self._steps:
            forward[tokens] = _normalize_rows(
                forward[tokens - 1] @ trans_exp * emit_exp[tokens]
            )
        backward[self._lasts] = trans_exp[:, 0]
        counts = np.zeros_like(trans_exp)
        for tokens in reversed(self._steps):
            message = _normalize_rows(emit_exp[tokens] * backward[tokens])
            backward[tokens - 1] = message @ trans_exp.T
            normalizer = (forward[tokens - 1] * backward[tokens - 1]).sum(axis=1)
            counts += (
                (forward[tokens - 1] / normalizer[:, None]).T @ message * trans_exp
            )
        marginals = _normalize_rows(forward * backward)
        return marginals, self._with_ends(counts, marginals)

    def observations(
        self, labels: np.ndarray, label_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one-hot `labels` and observed transition counts, shaped like `expectations`."""
        one_hot = np.eye(label_count)[labels]
        successors = np.setdiff1d(np.arange(len(labels)), self._firsts)
        return one_hot, self._with_ends(
            one_hot[successors - 1].T @ one_hot[successors], one_hot
        )

    def _with_ends(self, counts: np.ndarray, marginals: np.ndarray) -> np.ndarray:
        counts[0] += marginals[self._firsts].sum(axis=0)
        counts[:, 0] += marginals[self._lasts].sum(axis=0)
        return counts


def best_labels(
    bounds: np.ndarray,
    emission_fn: Callable[[slice | np.ndarray], np.ndarray],
    transitions: np.ndarray,
) -> np.ndarray:
    """Return the same labels as `Chains(bounds).viterbi`, in fewer steps.

    `emission_fn` scores the requested tokens, and every token is scored. Chains are split wherever
    all optimal paths provably have label 0, and the independent segments are decoded as one batch.
    """
    labels = np.zeros(bounds[-1], np.int64)
    if len(labels) and len(transitions) > 1:
        tokens = _find_ambiguous_tokens(len(labels), emission_fn, transitions)
        chain_ids = np.searchsorted(bounds, tokens, "right")
        segments = Chains(run_bounds(tokens + chain_ids - np.arange(len(tokens))))
        labels[tokens] = segments.viterbi(
            emission_fn(tokens).astype(np.float64), transitions
        )
    return labels


def _find_ambiguous_tokens(
    token_count: int,
    emission_fn: Callable[[slice], np.ndarray],
    transitions: np.ndarray,
) -> np.ndarray:
    """Return the indices of tokens that could have a non-zero label on an optimal path.

    On an optimal path, a maximal run of non-zero labels scores at least as much as zeros would. Its
    gain is bounded by the sum of each token's best emission and incoming transition gain, plus the
    best transition back to 0. A token has label 0 if that is negative for every run containing it.
    """
    transition_gains = transitions - transitions[0, 0]
    entry_gains = transition_gains[:, 1:].max(axis=0)
    exit_gain = transition_gains[1:, 0].max()
    gains = np.zeros(token_count + 1)
    for start in range(0, token_count, _BLOCK_TOKENS):
        block = slice(start, start + _BLOCK_TOKENS)
        scores = emission_fn(block).T.astype(np.float64, order="C")
        gains[1:][block] = (
            (scores[1:] + entry_gains[:, None]).max(axis=0)
            - scores[0]
            + _ROUNDING_TOLERANCE
        )
    sums = gains.cumsum()
    max_run_gain = (
        np.maximum.accumulate(sums[::-1])[-2::-1] - np.minimum.accumulate(sums)[:-1]
    )
    return np.flatnonzero(max_run_gain + exit_gain >= 0)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
