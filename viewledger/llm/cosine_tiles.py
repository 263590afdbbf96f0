"""Tiled search for all pairs that meet a cosine similarity threshold between two vector blocks.

In the principal component basis, the leading dimensions contribute most of a dot product. The rest
contribute at most the product of the two suffix norms (Cauchy-Schwarz). Each tile accumulates the
dimensions in stages and prunes the rows and columns that can't reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

TILE_ROWS = 256

# Rounding error from the rotation is far below this. Similarities within this distance of the
# threshold are recomputed from the original vectors.
TOLERANCE = 1e-9


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, so that squaring can't overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalize finite, nonzero vectors to unit length."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class RotatedVectors:
    """Vectors in the orthonormal `basis`, whose columns are ordered by decreasing energy."""

    def __init__(self, vectors: np.ndarray, basis: np.ndarray | None):
        self._original = rescale_vectors(vectors)
        self._rotated = (
            unit_vectors(vectors) if basis is None else unit_vectors(vectors) @ basis
        )
        dimensions = vectors.shape[1]
        stage_bounds = sorted(
            {0, dimensions // 8, dimensions // 4, dimensions // 2, dimensions}
        )
        self._stages = [
            np.ascontiguousarray(self._rotated[:, start:end])
            for start, end in pairwise(stage_bounds)
        ]
        self._suffix_norms = [
            np.linalg.norm(self._rotated[:, end:], axis=1) for end in stage_bounds[1:]
        ]

    def links(
        self, left: np.ndarray, right: np.ndarray | None, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, column indices and a boolean match matrix for tiles with matches.

        Compares `left` with `right`, or with itself if `right` is None. Each pair appears once.
        """
        projections = self._rotated[:, 0]
        radius = link_radius(threshold)
        row_tiles = self._tiles(left)
        column_tiles = row_tiles if right is None else self._tiles(right)
        for tile_index, rows in enumerate(row_tiles):
            for columns in column_tiles[tile_index if right is None else 0 :]:
                if projections[columns[0]] - projections[rows[-1]] > radius:
                    break
                if projections[rows[0]] - projections[columns[-1]] <= radius:
                    yield from self._compare(rows, columns, threshold)

    def _tiles(self, rows: np.ndarray) -> list[np.ndarray]:
        rows = rows[np.argsort(self._rotated[rows, 0], kind="stable")]
        return [
            rows[start : start + TILE_ROWS] for start in range(0, len(rows), TILE_ROWS)
        ]

    def _compare(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        scores = (
            np.where(rows[:, None] < columns, 0.0, -np.inf) if rows is columns else 0.0
        )
        for stage, suffix_norms in zip(self._stages, self._suffix_norms):
            scores = scores + stage[rows] @ stage[columns].T
            is_candidate = (
                scores + np.outer(suffix_norms[rows], suffix_norms[columns])
                >= threshold - TOLERANCE
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            if not row_mask.any():
                return
            rows = rows[row_mask]
            columns = columns[column_mask]
            scores = scores[row_mask][:, column_mask]
        near_threshold = np.abs(scores - threshold) <= TOLERANCE
        if near_threshold.any():
            a = self._original[rows]
            b = self._original[columns]
            cosines = (
                a @ b.T / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1)))
            )
            scores = np.where(near_threshold, cosines, scores)
        yield rows, columns, scores >= threshold


def link_radius(threshold: float) -> float:
    """Return the maximum distance between matching unit vectors, overall and along any one axis."""
    return float(np.sqrt(2 - 2 * (threshold - TOLERANCE)))


def merge_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's groups in place. On entry and exit, `roots` holds each group's lowest row."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
