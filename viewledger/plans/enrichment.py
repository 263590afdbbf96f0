"""Queries that derive analytic columns from the staging table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.durations import duration_readable
from viewledger.operators import enrich, estimates, title_rules, trending
from viewledger.plans.defaults import AS_OF
from viewledger.sources.inputs import read_input


def enrich_videos(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return every staged video with all seven analytic columns and its load timestamp."""
    return enrich.enrich(_read_staging(spark, data_dir), now)


def video_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's duration in seconds, as a formatted string and as a length bucket."""
    return enrich.with_length(_read_staging(spark, data_dir)).select(
        "video_id",
        "duration",
        "duration_seconds",
        duration_readable(F.col("duration")).alias("duration_readable"),
        "video_length_category",
    )


def video_content_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise each video using the built-in keyword rules."""
    categorised = enrich.with_category(_read_staging(spark, data_dir))
    return categorised.select("video_id", "title", "content_category")


def categorize_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each video using the user-defined keyword rules."""
    rules = read_input(spark, data_dir, "title_rules")
    return title_rules.label_titles(_read_staging(spark, data_dir), rules)


def video_engagement_scores(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute each video's performance score, engagement rate and like ratio."""
    scored = enrich.with_scores(_read_staging(spark, data_dir), strict)
    return scored.select(
        "video_id", "performance_score", "engagement_rate", "like_ratio"
    )


def trending_threshold(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the exact 90th percentile of views for videos published in the last 30 days."""
    return trending.threshold_summary(_read_staging(spark, data_dir), now)


def approx_trending_threshold(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Approximate the threshold and other view count percentiles for low-cost monitoring."""
    return estimates.estimate_view_percentiles(_read_staging(spark, data_dir), now)


def trending_flags(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Flag whether each video meets the global trending threshold."""
    flagged = trending.with_trending(_read_staging(spark, data_dir), now)
    return flagged.select("video_id", "view_count", "is_trending")


def channel_trending_flags(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Flag whether each video meets its channel's trending threshold."""
    flagged = trending.with_group_trending(
        _read_staging(spark, data_dir), ["channel_handle"], now
    )
    return flagged.select("video_id", "channel_handle", "view_threshold", "is_trending")


def trending_threshold_backfill(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    first_day: date | None = None,
) -> DataFrame:
    """Backfill the daily threshold and trending video count, year to date by default."""
    first_day = first_day or date(now.year, 1, 1)
    return trending.backfill_thresholds(_read_staging(spark, data_dir), first_day, now)


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "staging_videos")
