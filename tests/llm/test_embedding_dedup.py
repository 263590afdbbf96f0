"""Tests for embedding near-duplicate detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_df, collect_sorted_rows
from tests.llm.corpora import (
    sort_expected_rows,
    min_reachable_nodes,
    with_extra_columns,
)
from viewledger.llm.cosine_tiles import RotatedVectors, unit_vectors
from viewledger.llm.embedding_dedup import near_duplicates, principal_axes

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    """Generate clustered vectors of varying norm, with cosine similarities above and below 0.98."""
    rng = np.random.default_rng(dimensions)
    centroids = unit_vectors(
        rng.normal(size=(12, dimensions)) / np.arange(1, dimensions + 1)
    )
    noise = rng.normal(size=(count, dimensions)) * 0.18 / math.sqrt(dimensions)
    return (centroids[rng.integers(12, size=count)] + noise) * rng.uniform(
        0.1, 9, (count, 1)
    )


@pytest.mark.parametrize("dimensions", [1, 3, 32])
def test_tiles_emit_each_similar_pair_once(dimensions):
    vectors = make_clustered_vectors(900, dimensions)
    basis = np.linalg.svd(unit_vectors(vectors), full_matrices=False).Vh.T
    rotated = RotatedVectors(vectors, basis)
    blocks = np.split(np.arange(900), [600])
    pair_counts = np.zeros((900, 900), int)
    for left, right in [(blocks[0], None), (blocks[1], None), blocks]:
        for rows, columns, adjacency in rotated.links(left, right, 0.98):
            pair_counts[np.ix_(rows, columns)] += adjacency
    expected = unit_vectors(vectors) @ unit_vectors(vectors).T >= 0.98
    assert np.array_equal(pair_counts + pair_counts.T + np.eye(900), expected)


def test_degrees_and_components_match_brute_force(crowded_spark):
    vectors = make_clustered_vectors(400, 16)
    vectors = np.vstack([vectors, np.tile(vectors[7], (200, 1))])
    ids = np.random.default_rng(1).permutation(600).tolist()
    labels = np.arange(600) % 3 // 2
    similarities = unit_vectors(vectors) @ unit_vectors(vectors).T
    adjacency = (
        (similarities >= 0.98) & (labels[:, None] == labels) & ~np.eye(600, dtype=bool)
    )
    component_ids = min_reachable_nodes(
        ids, ((ids[i], ids[j]) for i, j in np.argwhere(adjacency))
    )
    expected = [
        (vec_id, int(row.sum()), component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, row in zip(ids, adjacency)
    ]

    embeddings_df = make_df(
        crowded_spark, zip(ids, vectors.tolist(), labels.tolist()), EMBEDDINGS_SCHEMA
    )
    result_df = near_duplicates(
        with_extra_columns(embeddings_df, "slab", "kept", "root"), block_values=16 * 25
    )
    assert collect_sorted_rows(result_df) == sort_expected_rows(expected)


def test_handles_edge_case_vectors_ids_and_labels(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    singletons = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    singletons += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 1)]
    rows = [
        *[(1, [1e300, 0.0], 0), (2, [1e-300, 0.0], 0), (None, [1.0, 0.0], 0)],
        *[(3, [0.0, 1.0], 0), (3, [0.0, 1.0], 0)],
        *[(4, [1.0, 0.0, 0.0], 0), (5, [1.0, 0.1, 0.0], 0)],
    ]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (None, 0, None, True),
        *[(3, 1, 3, True)] * 2,
    ]
    expected += [
        (4, 1, 4, True),
        (5, 1, 4, False),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in singletons),
    ]
    result_df = near_duplicates(make_df(spark, rows + singletons, EMBEDDINGS_SCHEMA))
    assert collect_sorted_rows(result_df) == sort_expected_rows(expected)
    assert near_duplicates(make_df(spark, [], EMBEDDINGS_SCHEMA)).collect() == []


def test_cosine_threshold_is_inclusive():
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(2, 2))).Q
    rotated = RotatedVectors(np.array([[1.0, 0.0], [3.0, 4.0]]), basis)
    for threshold, expected_count in [(0.6, 1), (math.nextafter(0.6, 1), 0)]:
        tiles = rotated.links(np.arange(2), None, threshold)
        assert sum(adjacency.sum() for *_, adjacency in tiles) == expected_count


def test_principal_axes_are_sorted_by_descending_energy(spark):
    embeddings_df = make_df(
        spark,
        [(n, [0.1 * (-1) ** n, 1.0, 0.0], 0) for n in range(10)],
        EMBEDDINGS_SCHEMA,
    )
    [basis] = principal_axes(embeddings_df.withColumn("dimensions", F.lit(3))).values()
    assert np.allclose(np.abs(basis), [[0, 1, 0], [1, 0, 0], [0, 0, 1]])
