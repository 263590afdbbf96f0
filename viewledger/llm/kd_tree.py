"""A KD-tree for exact maximum inner product search over integer vectors.

The distance from a query to a point is their negated inner product. The bounding box corner
furthest in the query's direction gives an upper bound on the score of every point in a subtree.
"""

from __future__ import annotations

import heapq

import numpy as np

LEAF_POINTS = 256
NO_SCORE = np.iinfo(np.int64).min + 1

_QUERIES_PER_TRAVERSAL = 1024

# Integer sums are exact in float64 below this limit; above it, bounds allow for rounding error.
_EXACT_DOUBLE_LIMIT = 2.0**52
_ROUNDING_TOLERANCE = 2.0**-50


class KdTree:
    """A KD-tree split at the median of the widest dimension, with a tight bounding box per node.

    The tree is complete: node `n` has the children `2n` and `2n + 1`, and the root is 1.
    """

    def __init__(
        self, points: np.ndarray, ids: np.ndarray, leaf_points: int = LEAF_POINTS
    ):
        self._first_leaf = 1 << ((len(points) - 1) // max(leaf_points, 2)).bit_length()
        self._members = {1: np.arange(len(points))}
        # Each row holds a node's bounding box: the upper corner followed by the lower corner.
        self._corners = np.zeros((2 * self._first_leaf, 2 * points.shape[1]))
        self._points, self._ids = points, ids
        for node in range(1, 2 * self._first_leaf):
            node_points = points[self._members[node]]
            upper = node_points.max(axis=0)
            lower = node_points.min(axis=0)
            self._corners[node] = np.concatenate([upper, lower])
            if node < self._first_leaf:
                mid = len(node_points) // 2
                order = np.argpartition(node_points[:, np.argmax(upper - lower)], mid)
                members = self._members.pop(node)[order]
                self._members[2 * node], self._members[2 * node + 1] = np.split(
                    members, [mid]
                )

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and ids of each query's top `k` points, breaking ties by smaller id.

        Points with the query's own id or a score below its minimum are excluded. Unfilled slots
        hold `NO_SCORE`.
        """
        scores = np.full((len(queries), k), NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        # Batch queries that descend to the same leaves, as they tend to prune the same subtrees.
        leaf_order = np.argsort(
            self._home_leaves(_split_by_sign(queries)), kind="stable"
        )
        for start in range(0, len(queries), _QUERIES_PER_TRAVERSAL):
            idx = leaf_order[start : start + _QUERIES_PER_TRAVERSAL]
            scores[idx], ids[idx] = self._walk(
                queries[idx], query_ids[idx], min_scores[idx], k
            )
        return scores, ids

    def _home_leaves(self, sign_parts: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(sign_parts), np.int64)
        for _ in range(self._first_leaf.bit_length() - 1):
            corner_diff = self._corners[2 * nodes + 1] - self._corners[2 * nodes]
            nodes = 2 * nodes + ((sign_parts * corner_diff).sum(axis=1) > 0)
        return nodes

    def _walk(
        self, queries: np.ndarray, query_ids: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse best-first, pruning a node for queries whose threshold exceeds its bound."""
        top_k = _TopK(min_scores, k)
        sign_parts = _split_by_sign(queries)
        extent = np.abs(self._corners[1]).reshape(2, -1).max(axis=0)
        max_abs_score = (np.abs(queries) @ extent).max()
        is_exact = max_abs_score < _EXACT_DOUBLE_LIMIT
        tolerance = (
            0 if is_exact else max_abs_score * queries.shape[1] * _ROUNDING_TOLERANCE
        )
        queries = queries.astype(np.float64 if is_exact else np.int64)

        frontier = [(0.0, 1, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            active = active[bounds >= top_k.floors[active]]
            if len(active) and node < self._first_leaf:
                children = [2 * node, 2 * node + 1]
                for child, bounds in zip(
                    children, self._corners[children] @ sign_parts[active].T
                ):
                    heapq.heappush(
                        frontier, (-bounds.max(), child, active, bounds + tolerance)
                    )
            elif len(active):
                members = self._members[node]
                products = queries[active] @ self._points[members].T.astype(
                    queries.dtype
                )
                is_not_self = query_ids[active][:, None] != self._ids[members]
                top_k.offer(
                    active, products.astype(np.int64), self._ids[members], is_not_self
                )
        return top_k.scores, top_k.ids


class _TopK:
    """Running top `k` points per query. Once full, a query's threshold is its kth best score."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros((len(min_scores), k), np.int64)

    def offer(
        self,
        query_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Merge candidate `scores`, with one row per query index and one column per id."""
        rows, columns = np.nonzero(
            mask & (scores >= self.floors[query_indices][:, None])
        )
        if len(rows) == 0:
            return
        updated = np.unique(query_indices[rows])
        k = self.scores.shape[1]
        query_keys = np.concatenate([np.repeat(updated, k), query_indices[rows]])
        scores = np.concatenate([self.scores[updated].ravel(), scores[rows, columns]])
        ids = np.concatenate([self.ids[updated].ravel(), ids[columns]])
        order = np.lexsort((ids, -scores, query_keys))
        top_indices = order[
            np.searchsorted(query_keys[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = scores[top_indices], ids[top_indices]
        self.floors[updated] = np.maximum(
            self.floors[updated], scores[top_indices[:, -1]]
        )


def _split_by_sign(queries: np.ndarray) -> np.ndarray:
    """Stack positive and negative parts, so a dot product with box corners is an upper bound."""
    return np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(
        np.float64
    )
