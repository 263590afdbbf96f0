"""Approximate monitoring metrics. Each takes one scan and shuffles only bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.operators.records import coalesce_aliases
from viewledger.operators.trending import is_recent

# The rank error of a KLL sketch of this size is about 0.0002.
QUANTILE_SKETCH_SIZE = 16_384
# A theta sketch is exact up to 2**14 values; beyond that its standard error is 0.8%.
DISTINCT_SKETCH_BITS = 14


def estimate_view_percentiles(
    videos: DataFrame, now: datetime, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate view percentiles for the 'recent' and 'all' scopes, without interpolation."""
    scopes = {
        "recent": F.when(is_recent(now), F.col("view_count")),
        "all": F.col("view_count"),
    }
    aggregates = []
    for scope, views in scopes.items():
        sketch = F.kll_sketch_agg_bigint(views, QUANTILE_SKETCH_SIZE)
        count = F.count(views)
        for percentile in percentiles:
            estimate = F.kll_sketch_get_quantile_bigint(sketch, F.lit(percentile / 100))
            aggregates.append(
                F.struct(
                    F.lit(scope).alias("scope"),
                    F.lit(percentile).alias("pct"),
                    count.alias("videos"),
                    F.when(count > 0, estimate).alias("view_estimate"),
                )
            )
    return videos.agg(F.array(*aggregates).alias("figures")).select(F.inline("figures"))


def estimate_coverage(records: DataFrame, window_days: int = 7) -> DataFrame:
    """Count rows and estimate distinct videos and channels per extraction date.

    Distinct videos over the trailing week are estimated by merging daily sketches to avoid a rescan.
    """
    daily_sketches = records.groupBy(F.to_date("extracted_at").alias("day")).agg(
        F.count("*").alias("deliveries"),
        _distinct_sketch(coalesce_aliases("video_id")).alias("videos"),
        _distinct_sketch(F.col("channel_handle")).alias("channels"),
    )
    window_end_dates = F.explode(F.sequence("day", F.date_add("day", window_days - 1)))

    def get_same_day_value(metric: Column) -> Column:
        return F.max(F.when(F.col("day") == F.col("extraction_date"), metric))

    metrics = (
        daily_sketches.withColumn("extraction_date", window_end_dates)
        .groupBy("extraction_date")
        .agg(
            get_same_day_value(F.col("deliveries")).alias("deliveries"),
            get_same_day_value(F.theta_sketch_estimate("videos")).alias("videos"),
            get_same_day_value(F.theta_sketch_estimate("channels")).alias("channels"),
            F.theta_sketch_estimate(
                F.theta_union_agg("videos", DISTINCT_SKETCH_BITS)
            ).alias("week_videos"),
        )
    )
    return metrics.filter(F.isnotnull("deliveries"))


def _distinct_sketch(text: Column) -> Column:
    # Theta sketches ignore empty strings, so hash first to count them like any other value.
    return F.theta_sketch_agg(
        F.when(text.isNotNull(), F.xxhash64(text)), DISTINCT_SKETCH_BITS
    )
