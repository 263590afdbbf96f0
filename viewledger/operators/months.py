"""Partitioning and partition pruning of videos by publication month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.times import midnight, month_start
from viewledger.operators.skew import shuffle_partitions

MONTH_COLUMN = "publication_month"


def cluster_by_month(videos: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Add `MONTH_COLUMN` (null for undated videos) and sort for a write partitioned by it.

    Range partitioning spreads a large month over many tasks and keeps a small one in a single
    file. Within a month, `sort_columns` lets readers skip most row groups using Parquet statistics.
    """
    return (
        videos.withColumn(MONTH_COLUMN, month_start(F.col("published_at")))
        .repartitionByRange(shuffle_partitions(videos), MONTH_COLUMN, *sort_columns)
        .sortWithinPartitions(MONTH_COLUMN, *sort_columns)
    )


def month_overlaps_range(first_day: date, last_day: date) -> Column:
    """Return a predicate for rows whose `MONTH_COLUMN` overlaps the inclusive date range."""
    return F.col(MONTH_COLUMN).between(
        *(month_start(midnight(day)) for day in (first_day, last_day))
    )
