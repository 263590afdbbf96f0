"""Data quality queries for the warehouse and its source feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewledger.jobs.quality import scan
from viewledger.operators import checks, estimates, feed_quality, quality
from viewledger.operators.configured_checks import run_configured_checks
from viewledger.plans.defaults import AS_OF
from viewledger.schemas import QUALITY_REPORT
from viewledger.sources.inputs import read_input
from viewledger.sources.scratch import new_scratch_path
from viewledger.sources.tables import Table


def quality_scan_job(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Run all 25 checks on core and staging, and write the results with the overall outcome."""
    return scan(
        read_input(spark, data_dir, "core_videos"),
        read_input(spark, data_dir, "staging_videos"),
        Table(
            spark, output or new_scratch_path(spark, "quality-report"), QUALITY_REPORT
        ),
        now,
    )


def quality_failed_rows(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the core rows that fail a check, with the check name and severity."""
    core_df = read_input(spark, data_dir, "core_videos")
    return checks.failed_rows(core_df, quality.core_row_checks(now), "video_id")


def average_views_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that mean view counts in core are plausible, overall and per channel."""
    return quality.check_mean_views(read_input(spark, data_dir, "core_videos"))


def configured_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user-defined checks on staging and core."""
    tables = {
        name: read_input(spark, data_dir, name)
        for name in ("core_videos", "staging_videos")
    }
    return run_configured_checks(read_input(spark, data_dir, "check_rules"), tables)


def raw_record_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run format, missing-value and duplicate checks on the raw records."""
    return feed_quality.check_raw_records(read_input(spark, data_dir, "video_records"))


def quality_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reject rate per day and reason, alongside the prior week's rate."""
    return feed_quality.daily_reject_rates(read_input(spark, data_dir, "video_records"))


def channel_freshness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each channel's feed freshness and number of missed extraction days."""
    return feed_quality.channel_freshness(
        read_input(spark, data_dir, "video_records"), now
    )


def approx_distinct_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct video and channel counts in the extracts per day and week."""
    return estimates.estimate_coverage(read_input(spark, data_dir, "video_records"))
