"""Derived analytic columns for the core table. Spark prunes any that the caller does not use."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions import durations, ratios
from viewledger.functions.categories import (
    CATEGORY_RULES,
    CategoryRule,
    content_category,
)
from viewledger.functions.times import timestamp
from viewledger.operators.trending import with_trending
from viewledger.schemas import COUNT_COLUMNS, ENRICHED_VIDEOS


def with_category(
    videos: DataFrame, rules: Sequence[CategoryRule] = CATEGORY_RULES
) -> DataFrame:
    """Add `content_category`."""
    upper_cased = videos.withColumn("_upper_title", F.upper("title"))
    category = content_category(F.col("_upper_title"), rules)
    return upper_cased.withColumn("content_category", category).drop("_upper_title")


def with_length(videos: DataFrame) -> DataFrame:
    """Add `duration_seconds` and `video_length_category`."""
    with_duration = videos.withColumn(
        "duration_seconds", durations.duration_seconds(F.col("duration"))
    )
    bucket = durations.length_category(F.col("duration_seconds"))
    return with_duration.withColumn("video_length_category", bucket)


def with_engagement(videos: DataFrame, strict: bool = False) -> DataFrame:
    """Add `engagement_rate`. If `strict` is set, an overflow fails the job."""
    rate = ratios.engagement_rate(*map(F.col, COUNT_COLUMNS), strict)
    return videos.withColumn("engagement_rate", rate)


def with_scores(videos: DataFrame, strict: bool = False) -> DataFrame:
    """Add `engagement_rate`, `performance_score` and `like_ratio`."""
    views, likes, comments = map(F.col, COUNT_COLUMNS)
    return with_engagement(videos, strict).withColumns(
        {
            "performance_score": ratios.performance_score(
                views, likes, comments, strict
            ),
            "like_ratio": ratios.like_ratio(views, likes, strict),
        }
    )


def with_row_analytics(videos: DataFrame, strict: bool = False) -> DataFrame:
    """Add the six row-level analytic columns."""
    return with_scores(with_length(with_category(videos)), strict)


def with_analytics(videos: DataFrame, now: datetime, strict: bool = False) -> DataFrame:
    """Add all seven analytic columns. No shuffle is needed once the trending threshold is known."""
    return with_row_analytics(with_trending(videos, now), strict)


def enrich(staging: DataFrame, now: datetime, strict: bool = False) -> DataFrame:
    """Build core rows from `staging`, with `loaded_at` set to `now`. No rows are filtered out."""
    enriched = with_analytics(staging, now, strict).withColumn(
        "loaded_at", timestamp(now)
    )
    return enriched.select(*ENRICHED_VIDEOS.names)


def with_audit_measures(videos: DataFrame, now: datetime) -> DataFrame:
    """Add `engagement_fraction` and `days_since_published` (in calendar days)."""
    return videos.withColumns(
        {
            "engagement_fraction": ratios.engagement_fraction(
                *map(F.col, COUNT_COLUMNS)
            ),
            "days_since_published": F.datediff(
                F.lit(now.date()), F.to_date("published_at")
            ),
        }
    )
