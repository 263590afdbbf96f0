"""Filters, metrics and lists for the dashboard.

Each function expects core videos that already have the analytic columns it uses; those built on
`summarise` also accept a pre-aggregated summary. Unpartitioned windows run only over aggregated
rows: categories, length buckets or months.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.aggregates import mean_percent
from viewledger.functions.durations import duration_class
from viewledger.functions.formatting import count_text, percent_text
from viewledger.functions.times import midnight, month_start, seconds_between, timestamp
from viewledger.operators.ordering import with_global_row_number
from viewledger.operators.rows import top_n
from viewledger.operators.summaries import (
    DAY_COLUMN,
    mean_engagement,
    mean_score,
    mean_views,
    summarise,
)
from viewledger.schemas import COUNT_COLUMNS, VIDEO_ID_LENGTH

TOP_VIDEOS = 10

# Column names mapped to their display headers in dashboard lists.
DISPLAY_HEADERS = {
    "title": "Title",
    "views_text": "Views",
    "likes_text": "Likes",
    "comments_text": "Comments",
    "engagement_text": "Engagement %",
    "content_category": "Category",
}


def filter_by_publication_date(
    videos: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter to an inclusive publication date range. No filter applies if either bound is None."""
    if start_date is None or end_date is None:
        return videos
    end_ts = timestamp(datetime.combine(end_date, time.max))
    return videos.filter(F.col("published_at").between(midnight(start_date), end_ts))


def filter_by_categories(videos: DataFrame, categories: Collection[str]) -> DataFrame:
    """Filter to the given categories. No filter applies if `categories` is empty."""
    return (
        videos.filter(F.col("content_category").isin(*categories))
        if categories
        else videos
    )


def get_filter_options(videos: DataFrame) -> DataFrame:
    """Return one row with the publication date range and categories, excluding undated videos."""
    return videos.filter(F.isnotnull("published_at")).agg(
        F.to_date(F.min("published_at")).alias("first_date"),
        F.to_date(F.max("published_at")).alias("last_date"),
        F.sort_array(F.collect_set("content_category")).alias("categories"),
    )


def headline_metrics(videos: DataFrame) -> DataFrame:
    """Return one row with the video count, total views, mean engagement and trending count."""
    return summarise(videos).select(
        F.col("videos").alias("total_videos"),
        "total_views",
        mean_engagement(),
        "trending_videos",
    )


def daily_timeline(videos: DataFrame) -> DataFrame:
    """Sum views, likes and comments by publication date, excluding undated videos."""
    return _summarise_by(videos, DAY_COLUMN).select(
        DAY_COLUMN, "total_views", "total_likes", "total_comments"
    )


def monthly_trend(videos: DataFrame) -> DataFrame:
    """Compute means per publication month, ranked in `place` by month descending, nulls first."""
    monthly_stats = videos.groupBy(
        month_start(F.col("published_at")).alias("publication_month")
    ).agg(
        F.count("*").alias("video_count"),
        F.avg("view_count").alias("avg_views"),
        F.avg("like_count").alias("avg_likes"),
        mean_percent("engagement_rate").alias("avg_engagement"),
    )
    rank_window = Window.orderBy(F.desc_nulls_first("publication_month"))
    return monthly_stats.withColumn("place", F.row_number().over(rank_window))


def category_distribution(videos: DataFrame) -> DataFrame:
    """Return each category's video count, share of videos and rank by count (`place`)."""
    counts = _summarise_by(videos, "content_category").select(
        "content_category", "videos"
    )
    rank_window = Window.orderBy(F.desc("videos"), "content_category")
    return counts.select(
        "*", _video_share(), F.row_number().over(rank_window).alias("place")
    )


def category_performance(videos: DataFrame) -> DataFrame:
    """Compute mean views, engagement and score per category."""
    return _summarise_by(videos, "content_category").select(
        "content_category", mean_views(), mean_engagement(), mean_score()
    )


def length_performance(videos: DataFrame) -> DataFrame:
    """Compute the video count, share, mean views and mean engagement per length bucket."""
    return _summarise_by(videos, "video_length_category").select(
        "video_length_category",
        "videos",
        _video_share(),
        mean_views(),
        mean_engagement(),
    )


def duration_class_performance(videos: DataFrame) -> DataFrame:
    """Compute the video count, mean views and mean engagement per `duration_class`."""
    classified = videos.withColumn(
        "duration_category", duration_class(F.col("duration"))
    )
    return summarise(classified, "duration_category").select(
        "duration_category",
        F.col("videos").alias("video_count"),
        mean_views(),
        mean_engagement(),
    )


def trending_summary(videos: DataFrame) -> DataFrame:
    """Summarise trending videos in one row, or return no rows if none are trending.

    Ties for the top category are broken alphabetically.
    """
    category_stats = summarise(videos.filter("is_trending"), "content_category")
    rank_window = Window.orderBy(
        F.isnull("content_category"), F.desc("videos"), "content_category"
    )
    with_top_category = category_stats.withColumn(
        "top_category", F.first("content_category").over(rank_window)
    )
    return summarise(with_top_category, "top_category").select(
        "trending_videos", mean_views(), mean_engagement(), "top_category"
    )


def health_status(videos: DataFrame, now: datetime) -> DataFrame:
    """Return one row of health metrics for the core table.

    Each record can have up to three issues, so completeness can be negative.
    """
    metrics = videos.agg(
        F.max("loaded_at").alias("last_update"),
        F.count("*").alias("total_records"),
        F.count_if(F.col("view_count") < 0).alias("negative_views"),
        F.count_if(F.col("like_count") < 0).alias("negative_likes"),
        F.count_if(F.length("video_id") != VIDEO_ID_LENGTH).alias("invalid_ids"),
    )
    seconds_since_update = seconds_between(F.col("last_update"), timestamp(now)).cast(
        "double"
    )
    issue_count = (
        F.col("negative_views") + F.col("negative_likes") + F.col("invalid_ids")
    )
    completeness = 100 - F.try_divide(100 * issue_count, "total_records")
    return metrics.select(
        "last_update",
        (seconds_since_update / 3600).alias("hours_since_update"),
        *metrics.columns[1:],
        issue_count.alias("issues"),
        F.when(issue_count == 0, "good").otherwise("issues").alias("status"),
        F.coalesce(completeness, F.lit(0.0)).alias("completeness"),
    )


def performance_points(videos: DataFrame) -> DataFrame:
    """Return one data point per video for the views vs. engagement chart."""
    return videos.select(
        "video_id",
        "title",
        "view_count",
        "like_count",
        "engagement_rate",
        "performance_score",
        "content_category",
    )


def trending_list(videos: DataFrame) -> DataFrame:
    """Return all trending videos, formatted for display."""
    return videos.filter("is_trending").select(
        "video_id",
        "title",
        count_text(F.col("view_count")).alias("views_text"),
        percent_text(F.col("engagement_rate")).alias("engagement_text"),
        "content_category",
    )


def rank_by_recency(videos: DataFrame) -> DataFrame:
    """Add a `place` column ranking all videos by publication time descending, nulls first."""
    return with_global_row_number(
        videos, [F.desc_nulls_first("published_at"), "video_id"], "place"
    )


def most_viewed_order() -> list[Column]:
    """Return the sort order shared by all most-viewed lists. Ties are broken by recency."""
    return [
        F.desc_nulls_last("view_count"),
        F.desc_nulls_first("published_at"),
        F.asc("video_id"),
    ]


def most_viewed(videos: DataFrame, limit: int = TOP_VIDEOS) -> DataFrame:
    """Return the most viewed videos with their rank (`place`)."""
    return top_n(videos, most_viewed_order(), limit)


def format_most_viewed(ranked: DataFrame) -> DataFrame:
    """Format the output of `most_viewed` for display."""
    return ranked.select(
        "place",
        "video_id",
        "title",
        count_text(F.col("view_count")).alias("views_text"),
        count_text(F.col("like_count")).alias("likes_text"),
        count_text(F.col("comment_count")).alias("comments_text"),
        percent_text(F.col("engagement_rate")).alias("engagement_text"),
        "content_category",
    )


def most_engaging(
    videos: DataFrame, nulls_first: bool, limit: int = TOP_VIDEOS
) -> DataFrame:
    """Return the top videos by engagement, then views, with their rank (`place`).

    With `nulls_first`, the default in many SQL databases, videos with a null rate sort first.
    """
    descending = F.desc_nulls_first if nulls_first else F.desc_nulls_last
    projected = videos.select(
        "video_id", "title", *COUNT_COLUMNS, "engagement_rate", "published_at"
    )
    order = [descending("engagement_rate"), descending("view_count"), "video_id"]
    return top_n(projected, order, limit).select("place", *projected.columns)


def with_display_headers(formatted: DataFrame) -> DataFrame:
    """Select the display columns of a formatted list and rename them to their headers."""
    display_cols = [name for name in DISPLAY_HEADERS if name in formatted.columns]
    return formatted.select(*display_cols).withColumnsRenamed(DISPLAY_HEADERS)


def _summarise_by(videos: DataFrame, key: str) -> DataFrame:
    """Summarise by `key`, excluding null keys (undated or unenriched videos)."""
    return summarise(videos, key).filter(F.isnotnull(key))


def _video_share() -> Column:
    return (F.col("videos") / F.sum("videos").over(Window.partitionBy())).alias("share")
