"""Test document chunking and best-fit sequence packing."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_df, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_expected_rows,
    edge_case_documents,
    with_extra_columns,
)
from viewledger.llm import packing
from viewledger.llm.tokenizing import ID_TYPE


def check_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Return each sequence's length, asserting its chunks are contiguous and within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(packed_rows, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id].append(chunk.length)
    assert all(sum(lengths) <= capacity for lengths in sequences.values())
    return [sum(lengths) for lengths in sequences.values()]


@given(st.integers(1, 33), st.lists(st.integers(0, 1000), max_size=80))
@settings(deadline=None)
def test_best_fit_matches_brute_force(capacity, raw_sizes):
    sizes = [1 + raw_size % capacity for raw_size in raw_sizes]
    bin_loads = defaultdict(int)
    for size, bin_id, offset in zip(
        sizes, *packing.best_fit(np.array(sizes), capacity)
    ):
        best_load = max(
            (load for load in bin_loads.values() if load + size <= capacity), default=0
        )
        assert offset == bin_loads[bin_id] == best_load
        bin_loads[bin_id] += size


def test_chunking_splits_only_long_documents_and_preserves_tokens(
    spark, word_tokenizer, word_ids
):
    expected = []
    for doc_id, text in edge_case_documents():
        ids = np.array([*word_ids(text), 0], ID_TYPE)
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    df = with_extra_columns(
        documents(spark, edge_case_documents()), "piece", "length", "ids"
    )
    assert collect_sorted_rows(
        packing.tokenize_and_chunk(df, word_tokenizer, end_id=0)
    ) == sort_expected_rows(expected)


def test_grouped_packing_matches_single_task_efficiency_with_duplicates(crowded_spark):
    rng = Random(1)
    lengths = [min(int(rng.expovariate(1 / 30)) + 1, 100) for _ in range(4000)] + [
        37
    ] * 2000
    chunks_df = make_df(crowded_spark, [(length,) for length in lengths], "length long")
    packed_rows = packing.pack(chunks_df, capacity=100, group_pieces=1500).collect()
    assert sorted(chunk.length for chunk in packed_rows) == sorted(lengths)
    single_task_bins, _ = packing.best_fit(np.sort(lengths)[::-1], 100)
    assert len(check_sequence_lengths(packed_rows, 100)) <= 1.003 * len(
        set(single_task_bins)
    )


def test_unpackable_chunks_are_kept_with_null_placement(spark):
    chunks_df = make_df(spark, [(6,), (4,), (11,), (0,), (None,)], "length int")
    packed_df = packing.pack(
        with_extra_columns(chunks_df, "offset", "group", "turn"), capacity=10
    )
    assert packed_df.columns == ["length", "group", "turn", "sequence_id", "offset"]
    assert collect_sorted_rows(
        packed_df, "length", "sequence_id", "offset"
    ) == sort_expected_rows(
        [(6, 0, 0), (4, 0, 6), (11, None, None), (0, None, None), (None, None, None)]
    )


def test_assembled_sequences_contain_chunk_token_ids(spark, word_tokenizer, word_ids):
    texts = {1: "one two three four five", 2: "six", 3: None, 4: "seven eight nine"}
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, texts.items()), word_tokenizer, 0, capacity=8
    )
    sequences = packing.assemble_sequences(
        packing.pack(chunks_df, capacity=8)
    ).collect()
    assert sorted(row.doc_ids for row in sequences) == [[1, 2], [4, 3]]
    for row in sequences:
        chunks = np.split(
            np.frombuffer(row.ids, ID_TYPE), list(accumulate(row.lengths))[:-1]
        )
        assert [chunk.tolist() for chunk in chunks] == [
            [*word_ids(texts[doc_id]), 0] for doc_id in row.doc_ids
        ]


def test_empty_input_produces_no_chunks(spark, word_tokenizer):
    assert (
        packing.pack(
            packing.tokenize_and_chunk(documents(spark, []), word_tokenizer, 0)
        ).collect()
        == []
    )
