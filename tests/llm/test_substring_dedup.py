"""Test substring deduplication against a brute-force n-gram index."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pytest

from tests.building import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents, sort_expected_rows, split_into_words
from viewledger.llm.substring_dedup import remove_duplicate_substrings


def brute_force_dedup(rows: list[corpora.Document], min_words: int) -> list[tuple]:
    def get_ngrams(doc_id, text):
        words = split_into_words(text) if doc_id is not None else []
        return [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]

    min_doc_ids, expected = {}, []
    for doc_id, text in rows:
        for ngram in get_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(doc_id, text))
            if min_doc_ids[ngram] < doc_id
        ]
        words, removed = split_into_words(text), {
            i + offset for i in starts for offset in range(min_words)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        expected.append(
            (
                doc_id,
                len(words),
                len(removed),
                [(r[0], r[-1] + 1) for r in runs],
                remaining_words,
            )
        )
    return sort_expected_rows(expected)


@pytest.mark.parametrize(
    ("min_words", "anchor_words", "block_bytes"),
    [(13, 5, 50_000), (4, 4, 1 << 22), (50, 2, 200_000)],
)
def test_dedup_matches_brute_force(crowded_spark, min_words, anchor_words, block_bytes):
    rows = corpora.overlapping_documents(seed=min_words)
    deduped_df = remove_duplicate_substrings(
        documents(crowded_spark, rows), min_words, anchor_words, block_bytes
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            list(map(tuple, row.repeats)),
            split_into_words(row.text),
        )
        for row in deduped_df.collect()
    ]
    assert sort_expected_rows(actual) == brute_force_dedup(rows, min_words)


def test_duplicate_rows_get_consistent_results_across_blocks(spark):
    passage = " ".join(corpora.random_words(Random(1), 20))
    rows = [
        *[(1, passage)] * 100,
        *[(2, f"{passage} own")] * 100,
        *[(None, passage)] * 100,
    ]
    df = documents(spark, rows).selectExpr("*", "map('a', 1) AS lot")
    deduped_df = remove_duplicate_substrings(df, block_bytes=5000)
    expected = [(1, 0, {"a": 1}), (2, 20, {"a": 1}), (None, 0, {"a": 1})] * 100
    assert collect_sorted_rows(
        deduped_df, "doc_id", "n_removed", "lot"
    ) == sort_expected_rows(expected)


def test_long_near_duplicate_keeps_only_unique_word(spark):
    words = corpora.random_words(Random(2), 400_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join([*words[:399_000], "own", *words[399_000:]])),
    ]
    deduped_df = remove_duplicate_substrings(documents(spark, rows)).filter(
        "doc_id = 2"
    )
    assert collect_sorted_rows(deduped_df, "text", "n_removed") == [("own ", 400_000)]


def test_preserves_remaining_whitespace_and_extra_columns(spark):
    rows = list(
        enumerate(["a b c", " Über\n\na  b\tc\nend\n", None, "a b c", "x y z x y z"], 1)
    )
    df = corpora.with_extra_columns(documents(spark, rows), "block", "row", "n_words")
    deduped_df = remove_duplicate_substrings(df, min_words=3, anchor_words=2)
    assert deduped_df.columns == [
        "doc_id",
        "block",
        "row",
        "text",
        "n_words",
        "n_removed",
        "repeats",
    ]
    expected_texts = ["a b c", " Über\n\nend\n", None, "", "x y z x y z"]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "block") == [
        (doc_id, text, "own block") for doc_id, text in enumerate(expected_texts, 1)
    ]


def test_passes_through_columns_of_any_type(crowded_spark):
    extra_exprs = [
        "timestamp'2024-03-10 01:30' AS t",
        "map('a', array(1.5)) AS m",
        "NULL AS `a.b`",
    ]
    df = documents(crowded_spark, [(1, "text")]).selectExpr("*", *extra_exprs)
    extra_columns = ["t", "m", "`a.b`"]
    assert collect_sorted_rows(
        remove_duplicate_substrings(df), *extra_columns
    ) == collect_sorted_rows(df, *extra_columns)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_and_null_input(spark, rows):
    assert (
        collect_sorted_rows(
            remove_duplicate_substrings(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )
