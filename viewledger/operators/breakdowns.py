"""Dashboard metrics broken down by channel, by tag and as a cube."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.aggregates import (
    to_hundredths,
    mean_of_hundredths,
    mean_percent,
    total,
    widen_for_sum,
)
from viewledger.functions.times import month_start
from viewledger.operators.percentiles import grouped_percentile, with_count_below
from viewledger.operators.reports import TOP_VIDEOS, most_viewed_order
from viewledger.operators.rows import top_n_per_key
from viewledger.operators.skew import find_hot_keys, lookup_join
from viewledger.sources.scratch import checkpointed

ROLLUP_DIMENSIONS = ("publication_month", "content_category", "video_length_category")


def channel_top_videos(videos: DataFrame, limit: int = TOP_VIDEOS) -> DataFrame:
    """Return each channel's most viewed videos, with their share of its total views."""
    keyed = _with_channel_key(videos)
    totals = keyed.groupBy("channel").agg(
        F.sum(widen_for_sum("view_count")).alias("channel_views")
    )
    top_videos = top_n_per_key(keyed, ["channel"], most_viewed_order(), limit).join(
        totals, "channel"
    )
    channel_views = F.col("channel_views").cast("double")
    share = F.when(channel_views > 0, F.col("view_count") / channel_views)
    return top_videos.select(
        "video_id",
        "channel_handle",
        "place",
        "title",
        "view_count",
        share.alias("view_share"),
    )


def channel_scorecard(videos: DataFrame) -> DataFrame:
    """Return summary metrics and exact median views per channel, ranked by total views."""
    metrics = videos.groupBy("channel_handle").agg(
        F.count("*").alias("videos"),
        total("view_count").alias("total_views"),
        mean_percent("engagement_rate").alias("avg_engagement"),
        F.count_if("is_trending").alias("trending_videos"),
        F.max("published_at").alias("last_published_at"),
    )
    metrics = checkpointed(_with_channel_key(metrics))
    hot_channels = find_hot_keys(videos, ["channel_handle"])
    medians = _with_channel_key(
        grouped_percentile(videos, hot_channels, "view_count", 50)
    )

    # Bitwise NOT reverses the sort order of integers and, unlike negation, cannot overflow.
    histogram = metrics.groupBy(F.bitwise_not("total_views").alias("reversed")).count()
    ranks = with_count_below(histogram, [], "reversed").select(
        F.bitwise_not("reversed").alias("total_views"),
        (F.col("below") + 1).alias("views_rank"),
    )
    hot_totals = find_hot_keys(metrics, ["total_views"])
    ranked = lookup_join(metrics, ranks, hot_totals, spread_by="channel_handle")
    return ranked.join(medians.drop("channel_handle"), "channel", "left").select(
        "channel_handle",
        "videos",
        "total_views",
        F.col("percentile").cast("double").alias("median_views"),
        "avg_engagement",
        "trending_videos",
        "last_published_at",
        "views_rank",
    )


def tag_performance(videos: DataFrame) -> DataFrame:
    """Aggregate reach per trimmed, lowercased tag. Expects one row per video with its `tags`."""
    normalized_tags = F.array_distinct(
        F.transform("tags", lambda tag: F.lower(F.trim(tag)))
    )
    video_tags = videos.withColumn("tag", F.explode(normalized_tags)).filter(
        F.col("tag") != ""
    )
    most_viewed = F.min(F.struct(F.bitwise_not("view_count"), "video_id"))
    return video_tags.groupBy("tag").agg(
        F.count("*").alias("videos"),
        F.count_distinct("channel_handle").alias("channels"),
        F.sum("view_count").alias("total_views"),
        F.avg("view_count").alias("avg_views"),
        most_viewed["video_id"].alias("top_video_id"),
    )


def rollup(videos: DataFrame) -> DataFrame:
    """Aggregate metrics by month, category and length, with 'all' subtotals for each dimension.

    `cube` with a distinct count would shuffle every row eight times. Instead, videos are
    pre-aggregated by channel and dimensions, which reduces even the largest channel to a few
    thousand rows. Each channel's subtotals are then computed within one partition.
    """
    monthly = videos.withColumn("publication_month", month_start(F.col("published_at")))
    pre_aggregated = monthly.groupBy(*ROLLUP_DIMENSIONS, "channel_handle").agg(
        F.count("*").alias("videos"),
        F.sum("view_count").alias("views"),
        F.sum(to_hundredths("engagement_rate")).alias("engagement"),
        F.count("engagement_rate").alias("rated"),
    )
    month = F.coalesce(F.date_format("publication_month", "yyyy-MM"), F.lit("unknown"))
    cube = pre_aggregated.repartition("channel_handle").withColumn(
        "publication_month", month
    )
    for dimension in ROLLUP_DIMENSIONS:
        cube = cube.withColumn(dimension, F.explode(F.array(dimension, F.lit("all"))))
    per_channel = cube.groupBy(*ROLLUP_DIMENSIONS, "channel_handle").agg(
        *(
            F.sum(name).alias(name)
            for name in ("videos", "views", "engagement", "rated")
        )
    )
    return per_channel.groupBy(*ROLLUP_DIMENSIONS).agg(
        F.sum("videos").alias("videos"),
        total("views").alias("total_views"),
        F.count("channel_handle").alias("channels"),
        mean_of_hundredths(F.sum("engagement"), F.sum("rated")).alias("avg_engagement"),
    )


def _with_channel_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key, `channel`, by wrapping the handle in a struct."""
    return df.withColumn("channel", F.struct("channel_handle"))
