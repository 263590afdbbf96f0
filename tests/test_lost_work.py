"""Tests that results are unchanged when recomputed after executor loss."""

from __future__ import annotations

import pytest

from tests.building import collect_sorted_rows
from viewledger.plans import extracts, reporting


def simulate_executor_loss(spark) -> None:
    """Remove all shuffle output and cached blocks to simulate losing the only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    "query",
    [reporting.newest_first, extracts.linked_channel_groups],
)
def test_ranking_and_iterative_queries_survive_executor_loss(
    crowded_spark, awkward_dir, query
):
    result_df = query(crowded_spark, awkward_dir)
    expected = collect_sorted_rows(result_df)
    simulate_executor_loss(crowded_spark)
    assert expected and collect_sorted_rows(result_df) == expected
