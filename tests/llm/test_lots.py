"""Test row salting on data skewed by duplicate rows."""

from __future__ import annotations

import pyarrow as pa

from tests.building import collect_sorted_rows
from tests.llm.corpora import documents, sort_expected_rows
from tests.test_lost_work import simulate_executor_loss
from viewledger.llm.blocks import DocumentBlocks
from viewledger.llm.lots import SaltedRows

ROWS = [*enumerate(["a text"] * 1000), *[(7, "a text")] * 1000, *[(None, None)] * 1000]


def test_duplicate_rows_do_not_skew_block_sizes(crowded_spark):
    blocks = DocumentBlocks(documents(crowded_spark, ROWS), block_bytes=10_000)
    sizes = blocks.map(
        lambda block: pa.table({"size": [len(block)]}), "size long"
    ).collect()
    assert sum(row.size for row in sizes) == len(ROWS)
    assert max(row.size for row in sizes) < 1.3 * len(ROWS) / blocks.count


def test_salts_are_stable_after_executor_loss(spark):
    salted_df = SaltedRows.of_documents(documents(spark, ROWS).repartition(5)).drawn(
        10_000
    )
    before = collect_sorted_rows(salted_df, "doc_id", "text", "lot")
    assert sort_expected_rows(row[:2] for row in before) == sort_expected_rows(ROWS)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(salted_df, "doc_id", "text", "lot") == before


def test_few_duplicates_and_long_text_do_not_trigger_checkpoint(spark, monkeypatch):
    monkeypatch.delattr("viewledger.llm.lots.checkpointed")
    df = documents(spark, [(1, "twice"), (1, "twice"), (2, "long " * 10_000)])
    assert (
        len(set(collect_sorted_rows(SaltedRows.of_documents(df).drawn(1000), "lot")))
        == 2
    )


def test_empty_input_has_zero_total_size(spark):
    salted_rows = SaltedRows.of_documents(documents(spark, []))
    assert (salted_rows.total, salted_rows.drawn(1000).collect()) == (0, [])
