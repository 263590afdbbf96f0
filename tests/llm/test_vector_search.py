"""Test top-k vector search against brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.building import make_df, collect_sorted_rows
from tests.llm.corpora import sort_expected_rows, with_extra_columns
from viewledger.llm import kd_tree
from viewledger.llm.kd_tree import NO_SCORE, KdTree
from viewledger.llm.vector_search import top_k

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(
    query_id: int, query: list[int], points: list[tuple], k: int
) -> list[tuple[int, int]]:
    scored = [
        (vec_id, math.sumprod(query, point))
        for vec_id, point in points
        if vec_id != query_id
    ]
    return sorted(scored, key=lambda hit: (-hit[1], hit[0]))[:k]


@pytest.mark.parametrize(
    ("count", "dimensions", "largest"),
    [(1, 2, 9), (9, 2, 9), (500, 3, 2), (500, 40, 999), (99, 4, 10**9)],
)
def test_kd_tree_finds_top_k_and_breaks_ties_by_smaller_id(count, dimensions, largest):
    rng = np.random.default_rng(count)
    points = rng.integers(-largest, largest, (count, dimensions))
    ids = rng.permutation(count)
    tree = KdTree(points, ids, leaf_points=4)
    scores, hit_ids = tree.search(
        points[:40], ids[:40], np.full(min(count, 40), NO_SCORE), 10
    )
    candidates = list(zip(ids.tolist(), points.tolist()))
    for (query_id, query), row_scores, row_ids in zip(
        candidates, scores.tolist(), hit_ids.tolist()
    ):
        hits = [hit for hit in zip(row_ids, row_scores) if hit[1] != NO_SCORE]
        assert hits == brute_force_top_k(query_id, query, candidates, 10)


def test_bounds_and_min_score_prune_most_leaves(monkeypatch):
    original_offer = kd_tree._TopK.offer
    leaf_visits = []
    monkeypatch.setattr(
        kd_tree._TopK, "offer", lambda *args: leaf_visits.append(original_offer(*args))
    )
    tree = KdTree(
        np.random.default_rng(0).integers(-999, 999, (4096, 3)), np.arange(4096), 16
    )
    query = np.array([[5, -3, 2]])
    query_id = np.array([-1])
    tree.search(query, query_id, np.array([10_000]), 5)
    assert not leaf_visits
    tree.search(query, query_id, np.array([NO_SCORE]), 5)
    assert 0 < len(leaf_visits) < 10


@pytest.mark.parametrize("shard_values", [100, 1 << 20])
def test_top_k_is_independent_of_shard_and_block_count(crowded_spark, shard_values):
    vectors = np.random.default_rng(1).normal(size=(100, 6)).astype(np.float32).tolist()
    rows = list(enumerate(vectors + [vectors[3]] * 50))
    points = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    expected = [
        (query_id, rank, *hit)
        for query_id, query in points[::3]
        for rank, hit in enumerate(brute_force_top_k(query_id, query, points, 10), 1)
    ]
    df = with_extra_columns(
        make_df(crowded_spark, rows, EMBEDDINGS_SCHEMA), "shard", "query", "score"
    )
    result_df = top_k(df.filter("vec_id % 3 = 0"), df, shard_values=shard_values)
    assert collect_sorted_rows(result_df) == sort_expected_rows(expected)


def test_duplicate_candidates_are_each_ranked_across_shards(spark):
    rows = [(1, [1.0, 0.0]), (2, [3.0, 0.0]), *[(3, [2.0, 0.0])] * 60, (4, [0.5, 0.0])]
    df = with_extra_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA), "lot")
    result_df = top_k(df.filter("vec_id = 1"), df, k=62, shard_values=20).orderBy(
        "rank"
    )
    assert [row.vec_id for row in result_df.collect()] == [2, *[3] * 60, 4]


@pytest.mark.parametrize("shard_values", [4, 1 << 20])
def test_large_magnitude_vectors_are_scored_exactly(spark, shard_values):
    vectors = [[1.0, 0.5], [2.0**22, 1.0], [0.25, 2.0**40], [-1.0, 2.0], [3.0, 0.0]]
    rows = list(enumerate([*vectors, [-(2.0**99), 0.0]]))
    points = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    expected = [
        (query_id, rank, *hit)
        for query_id, query in points[:3]
        for rank, hit in enumerate(brute_force_top_k(query_id, query, points, 3), 1)
    ]
    df = make_df(spark, rows, EMBEDDINGS_SCHEMA)
    result_df = top_k(df.filter("vec_id < 3"), df, k=3, shard_values=shard_values)
    assert collect_sorted_rows(result_df) == sort_expected_rows(expected)


@pytest.mark.parametrize("component", [1e30, -1e30])
def test_raises_when_top_k_score_overflows_int64(spark, component):
    df = make_df(spark, [(1, [1.0, 0.0]), (2, [component, 0.0])], EMBEDDINGS_SCHEMA)
    with pytest.raises(PySparkException, match="vectors 1 and 2 exceeds 64 bits"):
        top_k(df.filter("vec_id = 1"), df).collect()


def test_handles_invalid_duplicate_and_empty_input(spark):
    invalid_vectors = [None, [], [1.0, None], [1.0, math.nan], [math.inf, 0.0], [1.0]]
    rows = [(1, [1.0, 0.0]), (2, [-0.0001, 5.0]), (2, [-0.0001, 5.0]), (3, [0.0, 0.0])]
    df = make_df(
        spark,
        [*rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
        EMBEDDINGS_SCHEMA,
    )
    expected = [(1, 1, 3, 0), (1, 2, 2, -1024), (1, 3, 2, -1024)]
    expected += [(2, 1, 3, 0), (2, 2, 1, -1024)] * 2 + [
        (3, 1, 1, 0),
        (3, 2, 2, 0),
        (3, 3, 2, 0),
    ]
    assert collect_sorted_rows(top_k(df, df)) == sort_expected_rows(expected)
    empty_df = make_df(spark, [], EMBEDDINGS_SCHEMA)
    assert top_k(empty_df, df).collect() == top_k(df, empty_df).collect() == []
