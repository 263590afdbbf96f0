"""Dashboard reports. The core table stores no analytic columns, so each report derives its own."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.jobs import dashboard
from viewledger.operators import breakdowns, records, reports, statistics
from viewledger.operators.enrich import (
    with_analytics,
    with_category,
    with_engagement,
    with_length,
    with_scores,
)
from viewledger.operators.trending import with_trending
from viewledger.plans.defaults import AS_OF
from viewledger.sources.inputs import read_input
from viewledger.sources.scratch import new_scratch_path
from viewledger.sources.tables import Table, TableSet


def dashboard_report_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = AS_OF,
    first_day: date | None = date.min,
    last_day: date | None = date.max,
    categories: Collection[str] = (),
) -> DataFrame:
    """Write all reports using the date and category filters, and return their unpivoted metrics."""
    core_df = with_analytics(_read_core_videos(spark, data_dir), now)
    in_range_df = reports.filter_by_publication_date(core_df, first_day, last_day)
    tables = TableSet(spark, output or new_scratch_path(spark, "dashboard"))
    published_reports = dashboard.publish_dashboard(
        core_df, in_range_df, tables, now, categories
    )
    return dashboard.unpivot_metrics(published_reports)


def dashboard_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return core aggregated by month, category and length, with all subtotals."""
    cube_df = breakdowns.rollup(
        with_engagement(with_length(with_category(_read_core_videos(spark, data_dir))))
    )
    return Table(
        spark, output or new_scratch_path(spark, "rollup"), cube_df.schema
    ).replace(cube_df)


def headline_metrics(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the video count, views, mean engagement and trending video count."""
    return reports.headline_metrics(
        with_engagement(with_trending(_read_core_videos(spark, data_dir), now))
    )


def daily_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, likes and comments by publication date."""
    return reports.daily_timeline(_read_core_videos(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video count and mean views, likes and engagement by publication month."""
    return reports.monthly_trend(with_engagement(_read_core_videos(spark, data_dir)))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of videos in each category."""
    return reports.category_distribution(
        with_category(_read_core_videos(spark, data_dir))
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view and engagement metrics for each category."""
    return reports.category_performance(
        with_scores(with_category(_read_core_videos(spark, data_dir)))
    )


def length_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of videos, mean views and mean engagement for each length bucket."""
    return reports.length_performance(
        with_engagement(with_length(_read_core_videos(spark, data_dir)))
    )


def duration_class_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean views and engagement for each of the three duration classes."""
    return reports.duration_class_performance(
        with_engagement(_read_core_videos(spark, data_dir))
    )


def trending_summary(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the count, mean metrics and most frequent category of trending videos."""
    return reports.trending_summary(_read_enriched_videos(spark, data_dir, now))


def trending_videos_report(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return all trending videos, formatted for display."""
    return reports.trending_list(_read_enriched_videos(spark, data_dir, now))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and categories available in the dashboard filters."""
    return reports.get_filter_options(with_category(_read_core_videos(spark, data_dir)))


def filtered_videos(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = date(2024, 1, 1),
    last_day: date | None = date(2024, 6, 30),
    categories: Collection[str] = ("Challenge", "Gaming", "Entertainment"),
) -> DataFrame:
    """Filter videos by publication date range and category."""
    in_range_df = reports.filter_by_publication_date(
        _read_core_videos(spark, data_dir), first_day, last_day
    )
    filtered_df = reports.filter_by_categories(with_category(in_range_df), categories)
    return filtered_df.select(
        "video_id", "title", "published_at", "view_count", "content_category"
    )


def health_status(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report freshness, data quality issues and completeness for the core table."""
    return reports.health_status(_read_core_videos(spark, data_dir), now)


def performance_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the views vs. engagement chart."""
    return reports.performance_points(
        with_scores(with_category(_read_core_videos(spark, data_dir)))
    )


def performance_points_sample(
    spark: SparkSession, data_dir: str, size: int = statistics.SAMPLE_SIZE
) -> DataFrame:
    """Return a weighted sample of the views vs. engagement points, stratified by category."""
    return statistics.sample_points(
        with_engagement(with_category(_read_core_videos(spark, data_dir))), size
    )


def views_engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between views and engagement, per category and overall."""
    engagement_df = with_engagement(with_category(_read_core_videos(spark, data_dir)))
    return statistics.correlate_views_and_engagement(engagement_df)


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all core videos by publication time, newest first."""
    return reports.rank_by_recency(
        _read_core_videos(spark, data_dir).select("video_id", "title", "published_at")
    )


def top_by_views(
    spark: SparkSession, data_dir: str, limit: int = reports.TOP_VIDEOS
) -> DataFrame:
    """Return the most viewed videos, formatted for display."""
    ranked_df = reports.most_viewed(_read_core_videos(spark, data_dir), limit)
    return reports.format_most_viewed(with_engagement(with_category(ranked_df)))


def top_by_engagement(
    spark: SparkSession, data_dir: str, limit: int = reports.TOP_VIDEOS
) -> DataFrame:
    """Return the top videos by engagement rate under both nulls-first and nulls-last ordering."""
    engagement_df = with_engagement(_read_core_videos(spark, data_dir))
    nulls_first_df, nulls_last_df = (
        reports.most_engaging(engagement_df, nulls_first, limit).select(
            F.lit(label).alias("null_order"), "*"
        )
        for label, nulls_first in (("first", True), ("last", False))
    )
    return nulls_first_df.unionByName(nulls_last_df)


def channel_top_videos(
    spark: SparkSession, data_dir: str, limit: int = reports.TOP_VIDEOS
) -> DataFrame:
    """Return the most viewed videos for each channel."""
    return breakdowns.channel_top_videos(_read_core_videos(spark, data_dir), limit)


def channel_scorecard(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the headline metrics for each channel, ranked by views."""
    return breakdowns.channel_scorecard(
        with_engagement(with_trending(_read_core_videos(spark, data_dir), now))
    )


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reach metrics for each uploader tag, using the latest record per video."""
    accepted_df = records.get_accepted_records(
        read_input(spark, data_dir, "video_records"), keep=["snippet.tags"]
    )
    latest_df = records.latest_per_video(
        accepted_df, ["channel_handle", "view_count", "tags"]
    )
    return breakdowns.tag_performance(latest_df)


def _read_core_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "core_videos")


def _read_enriched_videos(
    spark: SparkSession, data_dir: str, now: datetime
) -> DataFrame:
    return with_engagement(
        with_category(with_trending(_read_core_videos(spark, data_dir), now))
    )
