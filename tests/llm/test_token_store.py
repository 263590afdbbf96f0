"""Test Elias-Fano encoding and token store round trips."""

from __future__ import annotations

import math
from io import BytesIO

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    sort_expected_rows,
    edge_case_documents,
    with_extra_columns,
)
from viewledger.llm import token_store
from viewledger.llm.elias_fano import EliasFano
from viewledger.llm.tokenizing import ID_TYPE


@given(
    st.lists(
        st.integers(0, 5) | st.integers(0, 10_000) | st.integers(0, 2**64 - 1)
    ).map(sorted)
)
@settings(deadline=None)
def test_elias_fano_round_trip_supports_random_access(values):
    stream = BytesIO(EliasFano.of(np.array(values, np.uint64)).to_bytes() + b"next")
    assert (
        EliasFano.read(stream).at(np.arange(len(values))[::-1]).tolist() == values[::-1]
    )
    assert stream.read() == b"next"


def test_elias_fano_size_is_near_optimal():
    boundaries = np.random.default_rng(0).integers(1, 2000, 20_000).cumsum()
    encoded = EliasFano.of(boundaries)
    assert np.array_equal(encoded.at(np.arange(20_000)), boundaries)
    assert (
        8 * len(encoded.to_bytes()) / 20_000 < math.log2(boundaries[-1] / 20_000) + 2.5
    )


def test_elias_fano_rejects_descending_values_and_out_of_range_indices():
    with pytest.raises(ValueError):
        EliasFano.of([2, 1])
    with pytest.raises(IndexError):
        EliasFano.of([1, 2]).at([2])


@pytest.mark.parametrize(("end_id", "id_bytes"), [(2, 2), (70_000, 4)])
def test_documents_round_trip_in_doc_id_order(
    crowded_spark, tmp_path, word_tokenizer, word_ids, end_id, id_bytes
):
    store_dir = str(tmp_path / "a store")
    df = with_extra_columns(
        documents(crowded_spark, edge_case_documents()), "start", "ids", "name"
    )
    token_store.write_store(df, store_dir, word_tokenizer, end_id)
    stored_rows = (
        token_store.read_store(crowded_spark, store_dir).orderBy("start").collect()
    )

    actual = [
        (row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in stored_rows
    ]
    expected = [
        (doc_id, [*word_ids(text), end_id]) for doc_id, text in edge_case_documents()
    ]
    assert sort_expected_rows(actual) == sort_expected_rows(expected)
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    end_offsets = np.cumsum([row.n_tokens for row in stored_rows]).tolist()
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.ids"))
        == end_offsets[-1] * id_bytes
    )


def test_shards_roll_over_when_full_and_support_doc_id_lookup(
    spark, tmp_path, word_tokenizer, word_ids
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    texts = {3 * number: f"document {number}" for number in range(60)}
    df = documents(session, texts.items())
    token_store.write_store(df, str(tmp_path), word_tokenizer, 2, shard_tokens=50)
    # Simulate an orphaned file left by a lost executor.
    (tmp_path / "shards" / "abandoned.ids").write_bytes(b"\x01")

    assert token_store.read_store(session, str(tmp_path)).count() == 60
    manifest = (
        token_store.read_manifest(session, str(tmp_path)).orderBy("start").collect()
    )
    assert [entry.first_doc_id for entry in manifest] == [0, 60, 120]
    shard = token_store.Shard(str(tmp_path), manifest[1].asDict())
    assert [shard[i].tolist() for i in shard.positions_of(63)] == [
        [*word_ids(texts[63]), 2]
    ]
    assert not shard.positions_of(64)


def test_duplicate_rows_are_written_by_multiple_tasks(
    crowded_spark, tmp_path, word_tokenizer
):
    df = documents(crowded_spark, [(3, "last"), *[(2, "again")] * 300, (1, "first")])
    token_store.write_store(df, str(tmp_path), word_tokenizer, 2, shard_tokens=10_000)
    stored_rows = (
        token_store.read_store(crowded_spark, str(tmp_path)).orderBy("start").collect()
    )
    assert [row.doc_id for row in stored_rows] == [1, *[2] * 300, 3]
    manifest = token_store.read_manifest(crowded_spark, str(tmp_path)).collect()
    assert max(entry.n_documents for entry in manifest) < 150


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path, word_tokenizer):
    token_store.write_store(documents(spark, []), str(tmp_path), word_tokenizer, 2)
    assert token_store.read_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        token_store.write_store(documents(spark, []), str(tmp_path), word_tokenizer, 2)
