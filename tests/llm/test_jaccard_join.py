"""Tests for the prefix-filtered Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.building import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents, sort_expected_rows
from viewledger.llm import jaccard_join
from viewledger.llm.shingle_sets import MAX_MATCHES, required_matches


def make_shingles(text: str | None, length: int = 5) -> frozenset:
    words = [word.encode().lower() for word in corpora.split_into_words(text)]
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + length]) for start in starts)


def brute_force_similar_pairs(
    shingle_sets: list[tuple[int, frozenset]], threshold: float
) -> set[tuple]:
    pairs = set()
    exact_threshold = Fraction(str(threshold))
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        overlap = len(left_set & right_set)
        union_size = len(left_set) + len(right_set) - overlap
        if overlap and left_id != right_id and overlap >= exact_threshold * union_size:
            pairs.add(
                (min(left_id, right_id), max(left_id, right_id), overlap / union_size)
            )
    return pairs


@pytest.mark.parametrize(("threshold", "length"), [(0.75, 5), (0.9, 2)])
def test_groups_match_brute_force(crowded_spark, monkeypatch, threshold, length):
    monkeypatch.setattr(jaccard_join, "SLICE_ROWS", 4)
    monkeypatch.setattr(jaccard_join, "HOT_SET_ROWS", 3)
    rows = corpora.overlapping_documents(seed=length)
    shingle_sets = [(doc_id, make_shingles(text, length)) for doc_id, text in rows]
    sets_with_id = [entry for entry in shingle_sets if entry[0] is not None]
    component_ids = corpora.min_reachable_nodes(
        dict(sets_with_id),
        (pair[:2] for pair in brute_force_similar_pairs(sets_with_id, threshold)),
    )

    docs = corpora.with_extra_columns(
        documents(crowded_spark, rows), "block", "component_id"
    )
    groups_df = jaccard_join.near_duplicate_groups(
        docs, threshold, length, block_bytes=60_000
    )
    assert collect_sorted_rows(groups_df) == sort_expected_rows(
        (doc_id, len(shingles), component_ids.get(doc_id))
        for doc_id, shingles in shingle_sets
    )


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_finds_all_similar_pairs_between_distinct_sets(spark, threshold):
    rows = corpora.overlapping_documents(seed=7)
    valid_rows = sorted(
        (doc_id, text) for doc_id, text in rows if doc_id is not None and text
    )
    canonical_ids, exact_pairs = {}, set()
    for doc_id, text in valid_rows:
        if (shingles := make_shingles(text)) and canonical_ids.setdefault(
            shingles, doc_id
        ) != doc_id:
            exact_pairs.add((canonical_ids[shingles], doc_id, 1.0))
    near_pairs = brute_force_similar_pairs(
        [(doc_id, shingles) for shingles, doc_id in canonical_ids.items()], threshold
    )
    pairs_df = jaccard_join.similar_pairs(documents(spark, rows), threshold)
    assert collect_sorted_rows(pairs_df) == sort_expected_rows(near_pairs | exact_pairs)


def test_connects_large_group_without_verifying_all_pairs(spark, monkeypatch):
    original_verify = jaccard_join._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    rng = Random(3)
    base = corpora.random_words(rng, 200)
    texts = [
        " ".join(corpora.apply_random_edits(rng, base, rng.randint(1, 3)))
        for _ in range(1000)
    ]
    groups_df = jaccard_join.near_duplicate_groups(documents(spark, enumerate(texts)))
    assert set(collect_sorted_rows(groups_df, "component_id")) == {(0,)}
    assert sum(pair_counts) < 5 * len(texts)


def test_duplicate_rows_share_a_group_across_blocks(spark):
    rows = [(1, "a b c d e f g h"), *[(2, "a b c d e f g")] * 200, *[(3, "x y")] * 200]
    groups_df = jaccard_join.near_duplicate_groups(
        documents(spark, rows), block_bytes=2000
    )
    assert collect_sorted_rows(groups_df) == sort_expected_rows(
        [(1, 4, 1), *[(2, 3, 1), (3, 1, 3)] * 200]
    )


def test_prefix_extends_while_next_token_is_infrequent():
    frequencies = np.array([[2] * 100, [2] * 28 + [10_000] * 72]).ravel()
    match_counts = required_matches(
        frequencies, np.array([0, 100, 200]), np.full(2, 100), np.full(2, 75)
    )
    assert match_counts.tolist() == [MAX_MATCHES, 3]


def test_deduplication_keeps_one_row_per_group(spark):
    at_threshold = [(1, "a b c d e f g"), (2, "A B C D E F G H")]
    below_threshold = [(3, "k l m n o p"), (4, "k l m n o p q")]
    unmatched = [
        (5, None),
        (6, None),
        (7, ""),
        (8, "É"),
        (9, "é"),
        (None, "x"),
        (None, "x"),
    ]
    rows = (
        at_threshold
        + below_threshold
        + unmatched
        + [(10, "same row"), (10, "same row"), (10, "id")]
    )
    deduped_df = jaccard_join.drop_near_duplicates(
        corpora.with_extra_columns(documents(spark, rows), "row", "turn")
    )
    expected = [at_threshold[0], *below_threshold, *unmatched, (10, "same row")]
    assert collect_sorted_rows(deduped_df) == sort_expected_rows(
        (*row, "own row", "own turn") for row in expected
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard_join.near_duplicate_groups(documents(spark, [])).collect() == []
