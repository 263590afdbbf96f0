"""Test load balance, rebalancing and slot assignment for weighted hash tree sharding."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from statistics import variance

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, edge_case_documents, with_extra_columns
from viewledger.llm.sharding import Shard, assign_shards, even_layout, shard_for_key

NUM_KEYS = 60_000


def count_shard_moves(
    spark, old_layout: list[Shard], new_layout: list[Shard]
) -> Counter:
    """Count keys per (old shard, new shard) pair, including keys that do not move."""
    grouped = spark.range(NUM_KEYS).groupBy(
        shard_for_key(F.col("id"), old_layout), shard_for_key(F.col("id"), new_layout)
    )
    return Counter({(old, new): count for old, new, count in grouped.count().collect()})


def test_keys_are_distributed_by_weight_regardless_of_layout_order(spark):
    layout = [replace(shard, weight=shard.number) for shard in even_layout(7)]
    counts = count_shard_moves(spark, layout, layout[::-1])
    assert counts == pytest.approx(
        {(n, n): NUM_KEYS * n / 21 for n in range(1, 7)}, rel=0.06
    )


def test_adding_shard_in_new_region_moves_keys_only_to_that_shard(spark):
    counts = count_shard_moves(spark, even_layout(8), even_layout(9))
    moved = {pair: count for pair, count in counts.items() if pair[0] != pair[1]}
    assert set(moved) == {(old, 8) for old in range(8)}
    assert sum(moved.values()) == pytest.approx(NUM_KEYS / 9, rel=0.05)


def test_increasing_shard_weight_moves_keys_only_into_enclosing_subtrees(spark):
    layout = even_layout(12)
    reweighted_layout = [replace(layout[0], weight=3), *layout[1:]]
    for old, new in count_shard_moves(spark, layout, reweighted_layout):
        into_region = new < 4 <= old
        into_rack = new < 2 <= old
        into_shard = new < 1 <= old
        assert old == new or into_region or into_rack or into_shard


def test_keys_are_balanced_across_thousands_of_shards(spark):
    layout = even_layout(2000, rack_shards=10, region_racks=20)
    counts = count_shard_moves(spark, layout, even_layout(1))
    # Uniform random assignment gives roughly Poisson counts, whose variance equals their mean.
    assert len(counts) == 2000 and variance(counts.values()) < 1.1 * NUM_KEYS / 2000


def test_slots_are_contiguous_and_ordered_by_key_with_hot_key(crowded_spark):
    rows = (
        edge_case_documents()
        + [(7, "hot")] * 200
        + [(doc_id, "") for doc_id in range(100, 500)]
    )
    df = with_extra_columns(
        documents(crowded_spark, rows), "Shard", "key", "_slice", "row"
    )
    sharded_df = assign_shards(df, even_layout(8))
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "key",
        "_slice",
        "row",
        "shard",
        "slot",
    ]
    actual = sharded_df.orderBy("slot").collect()
    assert len(actual) == len(rows)
    assert len({(row.doc_id, row.shard) for row in actual}) == len(dict(rows))
    for shard in range(8):
        shard_rows = [row for row in actual if row.shard == shard]
        keys = [row.doc_id for row in shard_rows if row.doc_id is not None]
        assert [row.slot for row in shard_rows] == list(
            range(len(shard_rows))
        ) and keys == sorted(keys)


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), even_layout(3)).collect() == []


@pytest.mark.parametrize(
    "layout",
    [[], [Shard(0, "a", "a", 0)], [Shard(0, "a", "a", -1)], even_layout(1) * 2],
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), layout)
