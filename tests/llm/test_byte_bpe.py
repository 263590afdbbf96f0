"""Tests for byte-level BPE: parity with reference implementations and round-trip decoding."""

from __future__ import annotations

from base64 import b64decode
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.building import make_df, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_expected_rows,
    edge_case_documents,
    with_extra_columns,
)
from viewledger.llm import byte_bpe
from viewledger.llm.tokenizing import ID_TYPE, vocabulary_file

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def test_ids_match_tiktoken_and_offsets_match_tokenizers(spark, byte_tokenizer):
    lines = Path(vocabulary_file("byte_bpe_50k.tiktoken")).read_text().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(str.split, lines)}
    tiktoken_encoding = tiktoken.Encoding(
        "own", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    hf_tokenizer = Tokenizer.from_file(byte_tokenizer)
    hf_tokenizer.encode_special_tokens = True

    encoded = byte_bpe.encode(
        documents(spark, edge_case_documents()), byte_tokenizer
    ).collect()
    assert len(encoded) == len(edge_case_documents())
    for row in encoded:
        offsets = np.frombuffer(row.offsets, ID_TYPE).reshape(-1, 2).tolist()
        assert np.frombuffer(
            row.ids, ID_TYPE
        ).tolist() == tiktoken_encoding.encode_ordinary(row.text or "")
        assert list(map(tuple, offsets)) == hf_tokenizer.encode(row.text or "").offsets


def test_round_trip_preserves_text(spark, byte_tokenizer):
    docs = with_extra_columns(
        documents(spark, edge_case_documents()), "IDS", "decoded", "a.b"
    )
    decoded_df = byte_bpe.decode(byte_bpe.encode(docs, byte_tokenizer), byte_tokenizer)
    expected = sort_expected_rows(
        (doc_id, text or "", "own a.b") for doc_id, text in edge_case_documents()
    )
    for result_df in (decoded_df, byte_bpe.round_trip(docs, byte_tokenizer)):
        assert result_df.columns[2:] == [
            "a.b",
            "ids",
            "offsets",
            "decoded",
            "decoded_text",
        ]
        assert (
            collect_sorted_rows(result_df, "doc_id", "decoded_text", "`a.b`")
            == expected
        )


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_character(
    spark, byte_tokenizer
):
    ids = Tokenizer.from_file(byte_tokenizer).encode("a🙂").ids
    packed = [
        np.array(sequence, ID_TYPE).tobytes()
        for sequence in (ids, ids[:-1], [ids[0], 999_999])
    ]
    encoded_df = make_df(spark, enumerate([*packed, None]), "number long, ids binary")
    decoded = collect_sorted_rows(
        byte_bpe.decode(encoded_df, byte_tokenizer), "number", "decoded_text"
    )
    assert decoded == [(0, "a🙂"), (1, "a�"), (2, "a�"), (3, "")]


def test_round_trip_handles_invalid_utf8_and_empty_input(spark, byte_tokenizer):
    # The invalid UTF-8 byte is deliberate test data.
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert byte_bpe.round_trip(invalid_df, byte_tokenizer).first().decoded_text == "a�b"
    assert byte_bpe.round_trip(documents(spark, []), byte_tokenizer).collect() == []


def test_rejects_tokenizer_without_full_byte_coverage(word_tokenizer):
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.ByteCodec(word_tokenizer)
