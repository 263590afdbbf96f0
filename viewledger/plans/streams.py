"""Streaming queries that process all available raw records and return the output table.

When rerun with the same `output`, a query resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewledger.plans.defaults import AS_OF
from viewledger.sources.inputs import read_input, stream_input
from viewledger.sources.scratch import new_scratch_path
from viewledger.streaming.records import (
    CategoryDashboard,
    IngestMonitor,
    LatestCounts,
    TrendingAlerts,
)


def stream_latest_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest title and counts for each video."""
    job = LatestCounts(spark, output or new_scratch_path(spark, "latest-counts"))
    job.start(stream_input(spark, data_dir, "video_records")).awaitTermination()
    return job.read()


def stream_category_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the current video count, total views and mean engagement per category."""
    job = CategoryDashboard(
        spark, output or new_scratch_path(spark, "category-dashboard")
    )
    job.start(stream_input(spark, data_dir, "video_records")).awaitTermination()
    return job.read()


def stream_ingest_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return volume, rejection, redelivery and late-arrival metrics per extraction hour."""
    job = IngestMonitor(spark, output or new_scratch_path(spark, "ingest-monitor"))
    job.start(stream_input(spark, data_dir, "video_records")).awaitTermination()
    return job.read()


def stream_trending_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Return one alert per video that newly reaches the trending threshold derived from staging."""
    job = TrendingAlerts(spark, output or new_scratch_path(spark, "trending-alerts"))
    records_df = stream_input(spark, data_dir, "video_records")
    job.start(
        records_df, read_input(spark, data_dir, "staging_videos"), now
    ).awaitTermination()
    return job.read()
