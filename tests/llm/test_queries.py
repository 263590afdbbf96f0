"""Test query results on sample tables against SQL and library references, and check query plans."""

from __future__ import annotations

import re
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.building import collect_sorted_rows
from tests.comparison import SPARK_TYPES, assert_same_rows
from tests.llm.corpora import sort_expected_rows
from tests.llm.test_packing import check_sequence_lengths
from tests.llm.test_pii import find_reference_spans
from tests.test_lost_work import simulate_executor_loss
from viewledger.llm import queries, queries_sql
from viewledger.llm.tokenizing import ID_TYPE
from viewledger.sources.inputs import input_path


@pytest.fixture(scope="module")
def sample(sample_dir) -> dict[int, dict]:
    rows = (
        pq.read_table(input_path(sample_dir, "documents")).sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="module")
def sample_ids(sample, word_ids) -> dict[int, list[int]]:
    return {doc_id: word_ids(row["text"]) for doc_id, row in sample.items()}


def get_final_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    [
        "embedding_near_duplicates",
        "nearest_vectors",
        "jaccard_groups",
        "repeated_passages",
    ],
)
def test_query_matches_sql_before_and_after_executor_loss(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{input_path(sample_dir, table)}'"
            )
        relation = connection.sql(getattr(queries_sql, name.upper()))
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        expected_dtypes = list(zip(relation.columns, types))
        expected_rows = relation.fetchall()
    result_df = getattr(queries, name)(spark, sample_dir)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)
    simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), expected_rows)


def test_repeated_passages_scans_input_once(spark, sample_dir, capsys):
    result_df = queries.repeated_passages(spark, sample_dir)
    result_df.collect()
    assert get_final_plan(result_df, capsys).count("FileScan") == 1


def test_sharding_avoids_python_udfs_and_moves_rows_only_to_new_shard(
    spark, sample_dir, sample, capsys
):
    result_df = queries.hash_tree_shards(spark, sample_dir)
    rows = result_df.collect()
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df, capsys))
    assert len(rows) == len(sample) and {row.shard for row in rows} == set(range(8))
    for row in rows:
        content = sample[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(content) + 1,
            crc32(content),
            "key",
        )
        assert row.grown_shard in (row.shard, 8)


def test_packing_uses_near_optimal_sequence_count(spark, sample_dir, sample_ids):
    rows = queries.best_fit_packing(spark, sample_dir).collect()
    for row in rows:
        ids = [*sample_ids[row.doc_id], 0][row.start : row.start + 2048]
        assert (row.length, row.ids_crc32) == (len(ids), crc32(np.array(ids, ID_TYPE)))
    sequence_lengths = check_sequence_lengths(rows, 2048)
    assert sum(sequence_lengths) == sum(len(ids) + 1 for ids in sample_ids.values())
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 2048


def test_token_store_round_trip_matches_reference_tokenizer(
    spark, sample_dir, sample_ids
):
    expected, start = [], 0
    for doc_id, ids in sample_ids.items():
        expected.append(
            (doc_id, start, len(ids) + 1, crc32(np.array([*ids, 2], ID_TYPE)))
        )
        start += len(ids) + 1
    assert collect_sorted_rows(
        queries.token_store_round_trip(spark, sample_dir)
    ) == sort_expected_rows(expected)


def test_byte_bpe_digests_match_reference_tokenizer(
    spark, sample_dir, sample, byte_tokenizer
):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = []
    for doc_id, row in sample.items():
        ids = np.array(tokenizer.encode(row["text"]).ids, ID_TYPE)
        digests = sha256(ids).hexdigest(), sha256(row["text"].encode()).hexdigest()
        expected.append((doc_id, len(ids), *digests))
    result_df = queries.byte_bpe_round_trip(spark, sample_dir).drop("offsets_crc32")
    assert collect_sorted_rows(result_df) == sort_expected_rows(expected)


def test_identifies_language_of_held_out_documents(spark, sample_dir, sample):
    rows = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == sample[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert len(rows) == len(sample) and np.mean(is_correct) > 0.97


def test_pii_detection_matches_reference_and_ignores_plain_prose(
    spark, sample_dir, sample
):
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(sample)
    for row in rows:
        text = sample[row.doc_id]["text"]
        reference_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        assert row.base_sha256 == sha256(",".join(reference_spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(reference_spans)
        assert set(reference_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", text) or not row.spans
