"""Flag trending videos: those whose views reach the 90th percentile of recently published videos.

The lookback window only determines the threshold. Every video is compared against it, so older
videos can trend and the share of trending videos is not necessarily 10%.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.aggregates import total
from viewledger.functions.json_text import nested_literal
from viewledger.functions.times import midnight
from viewledger.operators.percentiles import (
    exact_percentile_with_count,
    exact_percentile,
    grouped_percentile,
    percentile_of_counts,
)
from viewledger.operators.skew import find_hot_keys, lookup_join
from viewledger.schemas import THRESHOLD
from viewledger.sources.scratch import checkpointed

# The view count percentile a video must reach, and the lookback window on publication date.
TRENDING_PERCENT = 90
WINDOW_DAYS = 30

# Backfill batch size in days. Each batch's thresholds are collected to the driver and broadcast.
BACKFILL_DAYS_PER_SCAN = 1_000


def is_recent(now: datetime, window_days: int = WINDOW_DAYS) -> Column:
    """Match videos published strictly after midnight `window_days` ago, including future dates."""
    return F.col("published_at") > midnight(now.date() - timedelta(days=window_days))


def view_threshold(
    videos: DataFrame, now: datetime, window_days: int = WINDOW_DAYS
) -> Decimal | None:
    """Eagerly compute the exact threshold, or return None if no recent video has a view count."""
    recent = videos.filter(is_recent(now, window_days))
    return exact_percentile(recent, "view_count", TRENDING_PERCENT)


def meets_threshold(threshold: Decimal | None) -> Column:
    """Check whether `view_count` meets `threshold`. Never null, and supports predicate pushdown."""
    if threshold is None:
        return F.lit(False)
    views = F.col("view_count")
    return views.isNotNull() & (views >= math.ceil(threshold))


def is_between_thresholds(first: Decimal | None, second: Decimal | None) -> Column:
    """Match videos whose flag differs between two thresholds, using a range for data skipping."""
    bounds = [threshold for threshold in (first, second) if threshold is not None]
    if len(bounds) < 2:
        return meets_threshold(min(bounds, default=None))
    return meets_threshold(min(bounds)) & (F.col("view_count") < math.ceil(max(bounds)))


def threshold_summary(
    videos: DataFrame, now: datetime, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return a single row with the threshold and the number of videos used to compute it."""
    recent = videos.filter(is_recent(now, window_days))
    count, threshold = exact_percentile_with_count(
        recent, "view_count", TRENDING_PERCENT
    )
    return videos.sparkSession.range(1, numPartitions=1).select(
        F.lit(count).cast("bigint").alias("window_videos"),
        F.lit(threshold).cast(THRESHOLD).alias("view_threshold"),
    )


def with_trending(
    videos: DataFrame, now: datetime, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Add `is_trending` based on the global threshold."""
    return videos.withColumn(
        "is_trending", meets_threshold(view_threshold(videos, now, window_days))
    )


def with_group_trending(
    videos: DataFrame, by: Sequence[str], now: datetime, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Add a per-group `view_threshold` and the corresponding `is_trending` flag."""
    recent = videos.filter(is_recent(now, window_days))
    hot_keys = find_hot_keys(videos, by)
    thresholds = grouped_percentile(
        recent, hot_keys, "view_count", TRENDING_PERCENT
    ).select(*by, F.col("percentile").cast(THRESHOLD).alias("view_threshold"))
    joined = lookup_join(videos, thresholds, hot_keys, spread_by="video_id")
    is_trending = F.col("view_count") >= F.col("view_threshold")
    return joined.withColumn("is_trending", F.coalesce(is_trending, F.lit(False)))


def backfill_thresholds(
    videos: DataFrame, first_day: date, now: datetime, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute the daily threshold and trending video count from `first_day` through `now`.

    Each as-of date includes the videos published by that date at the same time of day as `now`,
    using their stored view counts. The table is scanned once per `BACKFILL_DAYS_PER_SCAN` days.
    """
    if first_day > now.date():
        raise ValueError(f"a backfill cannot start on {first_day}, which is after now")
    offsets = range(
        BACKFILL_DAYS_PER_SCAN,
        (now.date() - first_day).days + 1,
        BACKFILL_DAYS_PER_SCAN,
    )
    starts = [first_day, *(first_day + timedelta(days) for days in offsets)]
    ends = [
        datetime.combine(start - timedelta(1), now.time()) for start in starts[1:]
    ] + [now]
    batches = (
        _backfill(videos, start, end, window_days) for start, end in zip(starts, ends)
    )
    return reduce(DataFrame.union, batches)


def _backfill(
    videos: DataFrame, first_day: date, now: datetime, window_days: int
) -> DataFrame:
    last_day = now.date()
    day_count = (last_day - first_day).days + 1
    spans = checkpointed(_day_spans(videos, first_day, now, window_days))

    in_window = spans.filter(F.col("known_from") <= F.col("recent_until"))
    days_in_window = F.explode(F.sequence("known_from", "recent_until")).alias(
        "as_of_date"
    )
    daily_counts = in_window.select(days_in_window, "view_count", "count")
    thresholds = checkpointed(
        percentile_of_counts(
            daily_counts, ["as_of_date"], "view_count", TRENDING_PERCENT
        )
    )
    window_sizes = (
        in_window.groupBy("known_from", "recent_until")
        .agg(F.sum("count").alias("window_videos"))
        .select(days_in_window, "window_videos")
    )
    daily_metrics = videos.sparkSession.range(day_count, numPartitions=1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("as_of_date")
    )
    for df in (
        window_sizes,
        thresholds,
        _count_meeting_threshold(spans, thresholds, last_day),
    ):
        daily_metrics = daily_metrics.unionByName(df, allowMissingColumns=True)
    return daily_metrics.groupBy("as_of_date").agg(
        total("window_videos").alias("window_videos"),
        F.max("percentile").cast(THRESHOLD).alias("view_threshold"),
        total("trending_videos").alias("trending_videos"),
    )


def _day_spans(
    videos: DataFrame, first_day: date, now: datetime, window_days: int
) -> DataFrame:
    """Count videos by view count, first as-of date and last date in the lookback window."""
    just_before_publish = F.col("published_at") - timedelta(microseconds=1)
    time_of_day = now - datetime.combine(now.date(), time.min)
    known_from = F.date_add((just_before_publish - time_of_day).cast("date"), 1)
    recent_until = F.date_add(just_before_publish.cast("date"), window_days)
    last_day = F.lit(now.date())
    day_before_start = F.lit(first_day - timedelta(days=1))
    eligible_videos = videos.filter(
        F.col("view_count").isNotNull() & (known_from <= last_day)
    )
    return eligible_videos.groupBy(
        F.greatest(known_from, F.lit(first_day)).alias("known_from"),
        F.greatest(F.least(recent_until, last_day), day_before_start).alias(
            "recent_until"
        ),
        "view_count",
    ).count()


def _count_meeting_threshold(
    spans: DataFrame, thresholds: DataFrame, last_day: date
) -> DataFrame:
    """Return partial counts of the videos published as of each day that meet its threshold.

    View counts are first bucketed by the highest threshold they meet. This preserves every
    comparison and makes the row count depend only on the number of days.
    """
    bounds = sorted({math.ceil(row.percentile) for row in thresholds.collect()})
    views = F.col("view_count")
    lower_bounds = F.filter(
        nested_literal(bounds, "array<bigint>"), lambda bound: bound <= views
    )
    bucket_counts = (
        spans.filter(meets_threshold(min(bounds, default=None)))
        .groupBy("known_from", F.array_max(lower_bounds).alias("view_count"))
        .agg(F.sum("count").alias("trending_videos"))
    )
    daily = bucket_counts.withColumn(
        "as_of_date", F.explode(F.sequence("known_from", F.lit(last_day)))
    )
    joined = daily.join(F.broadcast(thresholds), "as_of_date")
    return joined.filter(views >= F.col("percentile")).select(
        "as_of_date", "trending_videos"
    )
