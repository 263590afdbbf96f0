"""Sampling and correlation of views vs. engagement, for tables too large to plot in full."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.aggregates import to_hundredths
from viewledger.operators.ordering import sum_preceding
from viewledger.operators.percentiles import with_count_below
from viewledger.operators.rows import top_n_per_key
from viewledger.sources.scratch import checkpointed

SAMPLE_SIZE = 200

_CATEGORY = "content_category"


def sample_points(
    videos: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` videos per category, excluding null engagement rates.

    `weight` is the number of videos each sampled row represents. The videos with the lowest
    hashes are selected, so the sample depends only on the video IDs and `seed`.
    """
    points = videos.select(
        "video_id", _CATEGORY, "view_count", "engagement_rate"
    ).filter(F.isnotnull("engagement_rate"))
    hash_order = [F.xxhash64("video_id", F.lit(seed)), "video_id"]
    sampled = top_n_per_key(points, [_CATEGORY], hash_order, sample_size)
    weight = F.count("*") / F.least(F.count("*"), F.lit(sample_size))
    weights = points.groupBy(_CATEGORY).agg(weight.alias("weight"))
    return sampled.join(weights, _CATEGORY).select(*points.columns, "weight")


def correlate_views_and_engagement(videos: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations of ln(views) and engagement per category and 'all'.

    Both are exact. Views are ranked from value counts, so no category is sorted in a single task.
    They are then aggregated by engagement value, leaving under 200,000 rows per category to rank.
    """
    weight = F.col("count")
    stats_by_engagement = (
        _with_centred_views(_weighted_points(videos))
        .groupBy(_CATEGORY, "engagement")
        .agg(
            F.sum(weight).alias("count"),
            F.min("view_count").alias("least_views"),
            F.max("view_count").alias("most_views"),
            *(
                _weighted_sums(F.col(name), weight).alias(name)
                for name in ("log_views", "view_rank")
            ),
        )
    )
    window = Window.partitionBy(_CATEGORY)
    group_size = F.sum(weight).over(window)
    engagement = F.col("engagement").cast("double")
    count_below = sum_preceding(weight, window.orderBy("engagement"))
    centred = stats_by_engagement.withColumns(
        {
            "deviation": engagement
            - F.sum(weight * engagement).over(window) / group_size,
            "engagement_rank": _centred_rank(count_below, weight, group_size),
        }
    )
    has_variance = (F.min("least_views") < F.max("most_views")) & (F.count("*") > 1)
    pearson = _correlation(F.col("log_views"), F.col("deviation"), weight)
    spearman = _correlation(F.col("view_rank"), F.col("engagement_rank"), weight)
    return centred.groupBy(_CATEGORY).agg(
        F.sum(weight).alias("videos"),
        F.when(has_variance, pearson).alias("pearson"),
        F.when(has_variance, spearman).alias("spearman"),
    )


def _weighted_points(videos: DataFrame) -> DataFrame:
    """Return each distinct point with its `count`, once for its category and once for 'all'."""
    grouped = videos.filter(F.col("view_count") > 0).groupBy(
        _CATEGORY, "view_count", to_hundredths("engagement_rate").alias("engagement")
    )
    point_counts = checkpointed(grouped.count()).filter(F.isnotnull("engagement"))
    return point_counts.withColumn(
        _CATEGORY, F.explode(F.array(_CATEGORY, F.lit("all")))
    )


def _with_centred_views(points: DataFrame) -> DataFrame:
    """Add `log_views` and `view_rank`, both mean-centred within each category."""
    log_views = F.log("view_count")
    group_size = F.sum("count")
    category_stats = points.groupBy(_CATEGORY).agg(
        group_size.alias("size"),
        (F.sum(F.col("count") * log_views) / group_size).alias("mean"),
    )
    ranked = with_count_below(points, [_CATEGORY], "view_count")
    # Small enough to broadcast: one row per keyword rule, plus two.
    return ranked.join(F.broadcast(category_stats), _CATEGORY).withColumns(
        {
            "log_views": log_views - F.col("mean"),
            "view_rank": _centred_rank(F.col("below"), F.col("tied"), F.col("size")),
        }
    )


def _centred_rank(count_below: Column, tie_count: Column, group_size: Column) -> Column:
    """Return the average rank of the tied values minus the mean rank of the group."""
    return count_below + (tie_count - group_size) / 2


def _weighted_sums(x: Column, weight: Column) -> Column:
    return F.struct(
        F.sum(weight * x).alias("plain"), F.sum(weight * x * x).alias("squared")
    )


def _correlation(x_sums: Column, y: Column, weight: Column) -> Column:
    """Compute the correlation of centred x and y from the `_weighted_sums` of x per value of y."""
    denominator = F.sqrt(F.sum(x_sums["squared"]) * F.sum(weight * y * y))
    return F.try_divide(F.sum(x_sums["plain"] * y), denominator)
