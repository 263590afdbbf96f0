"""Storage layout that speeds up lookups on core, in place of database indexes.

Partitioning by publication month enables partition pruning for date ranges. Within a month, rows
are sorted by category and views, so Parquet statistics let filters on category, views or trending
status skip most row groups.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators.months import (
    MONTH_COLUMN,
    cluster_by_month,
    month_overlaps_range,
)
from viewledger.operators.reports import filter_by_publication_date
from viewledger.schemas import DATE, ENRICHED_VIDEOS, TIMESTAMP, struct
from viewledger.sources.tables import Table


class MonthlyCore:
    """Enriched core videos partitioned by month, with a separate partition for undated videos."""

    def __init__(self, spark: SparkSession, path: str):
        schema = struct(ENRICHED_VIDEOS, created_at=TIMESTAMP, publication_month=DATE)
        self.table = Table(spark, path, schema, partition_by=MONTH_COLUMN)

    def write(self, videos_df: DataFrame) -> DataFrame:
        """Overwrite the table with `videos_df` and return the written rows."""
        sort_columns = ["content_category", "view_count", "video_id"]
        return self.table.replace(cluster_by_month(videos_df, sort_columns))

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return videos published in the inclusive date range, reading only matching partitions."""
        pruned_df = self.table.read().filter(month_overlaps_range(start_date, end_date))
        return filter_by_publication_date(pruned_df, start_date, end_date)
