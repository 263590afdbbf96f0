"""Weighted k-means for bounded-size aggregates collected from Spark."""

from __future__ import annotations

import numpy as np


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    distances = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def fit_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, restarts: int = 8
) -> np.ndarray:
    """Return the `k` centres of the lowest-cost k-means++ run, or all distinct points if fewer."""
    distinct = np.unique(points, axis=0)
    if len(distinct) <= k:
        return distinct
    rng = np.random.default_rng(0)
    runs = [
        _refine_centres(points, weights, _init_centres(points, weights, k, rng))
        for _ in range(restarts)
    ]
    return min(
        runs, key=lambda centres: weights @ find_nearest_centres(points, centres)[1]
    )


def _init_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centre_indices, sampling_weights = [], weights
    for _ in range(k):
        centre_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = (
            weights * find_nearest_centres(points, points[centre_indices])[1]
        )
    return points[centre_indices]


def _refine_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iter: int = 100
) -> np.ndarray:
    labels = None
    for _ in range(max_iter):
        prev_labels = labels
        labels = find_nearest_centres(points, centres)[0]
        if np.array_equal(labels, prev_labels):
            break
        for cluster in np.unique(labels):
            in_cluster = labels == cluster
            centres[cluster] = np.average(
                points[in_cluster], axis=0, weights=weights[in_cluster]
            )
    return centres
