"""Data quality checks for the warehouse's core and staging tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.durations import DURATION_PATTERN
from viewledger.functions.parsing import is_integer, matches
from viewledger.functions.times import timestamp
from viewledger.operators.checks import (
    Check,
    MetricCheck,
    RowCheck,
    UniqueCheck,
    scan,
    with_overall_outcome,
)
from viewledger.operators.records import FIELD_ALIASES
from viewledger.schemas import COUNT_COLUMNS, VIDEO_ID_LENGTH

# Validation rules and thresholds.
VIDEO_ID_PATTERN = "[A-Za-z0-9_-]{11}"
MAX_TITLE_LENGTH = 200
EARLIEST_PUBLICATION = datetime(2005, 1, 1)
WARN_AGE = timedelta(days=1)
FAIL_AGE = timedelta(days=2)
FEW_ROWS = 10
WARN_MEAN_VIEWS = 1000
FAIL_MEAN_VIEWS = 100


def freshness(column: str, now: datetime) -> RowCheck:
    """Build a check that warns if `column` is over one day old and fails if over two days old."""
    timestamp_col = F.col(column)
    return RowCheck(
        "freshness",
        fail=timestamp_col < timestamp(now - FAIL_AGE),
        warn=timestamp_col < timestamp(now - WARN_AGE),
    )


def core_row_checks(now: datetime) -> list[RowCheck]:
    """Build the row-level checks for the core table. Nulls violate only the `missing` checks."""
    published_at = F.col("published_at")
    return [
        RowCheck("missing_id", "video_id IS NULL"),
        RowCheck("missing_title", "title IS NULL"),
        RowCheck("missing_published", "published_at IS NULL"),
        RowCheck("missing_views", "view_count IS NULL"),
        RowCheck("negative_views", "view_count < 0"),
        RowCheck("negative_likes", "like_count < 0"),
        RowCheck("negative_comments", "comment_count < 0"),
        RowCheck("id_length", f"length(video_id) != {VIDEO_ID_LENGTH}"),
        RowCheck("id_pattern", ~matches(F.col("video_id"), VIDEO_ID_PATTERN)),
        RowCheck("empty_title", "title = ''"),
        RowCheck("long_title", warn=f"length(title) > {MAX_TITLE_LENGTH}"),
        RowCheck("future_date", published_at > timestamp(now)),
        RowCheck("early_date", published_at < timestamp(EARLIEST_PUBLICATION)),
        freshness("loaded_at", now),
        RowCheck("likes_over_views", warn="like_count > view_count"),
        RowCheck("duration_format", ~matches(F.col("duration"), DURATION_PATTERN)),
    ]


def integer_checks(videos: DataFrame) -> list[RowCheck]:
    """Build checks that the counts are integers. `bigint` columns pass on their type alone."""
    dtypes = dict(videos.dtypes)
    return [
        RowCheck(
            f"{FIELD_ALIASES[name]}_integer",
            (
                "false"
                if dtypes[name] == "bigint"
                else ~is_integer(F.col(name).cast("string"))
            ),
        )
        for name in COUNT_COLUMNS
    ]


def build_core_suite(core: DataFrame, now: datetime) -> list[Check]:
    """Build the 21 checks for the core table."""
    return [
        MetricCheck(
            "row_count", F.count("*"), lambda n: n == 0, warn=lambda n: n < FEW_ROWS
        ),
        UniqueCheck("duplicate_id", "video_id"),
        *integer_checks(core),
        *core_row_checks(now),
    ]


def build_staging_suite() -> list[Check]:
    """Build the 4 checks for the staging table."""
    return [
        MetricCheck("row_count", F.count("*"), lambda n: n == 0),
        RowCheck("missing_id", "video_id IS NULL"),
        UniqueCheck("duplicate_id", "video_id"),
        RowCheck("missing_views", "view_count IS NULL"),
    ]


def run_warehouse_checks(
    core: DataFrame, staging: DataFrame, now: datetime
) -> DataFrame:
    """Run the core and staging suites and return their results with the overall outcome."""
    core_results = scan(core, build_core_suite(core, now)).withColumn(
        "table_name", F.lit("core")
    )
    staging_results = scan(staging, build_staging_suite()).withColumn(
        "table_name", F.lit("staging")
    )
    return with_overall_outcome(core_results.unionByName(staging_results))


def check_mean_views(videos: DataFrame) -> DataFrame:
    """Check mean views against the thresholds, for the whole table and for each channel."""
    check = MetricCheck(
        "avg_views",
        F.avg("view_count"),
        fail=lambda mean: mean.isNull() | (mean <= FAIL_MEAN_VIEWS),
        warn=lambda mean: mean <= WARN_MEAN_VIEWS,
    )
    aggregations = [
        F.count("*").alias("videos"),
        check.metric.alias(check.name),
        check.outcome(check.metric).alias("outcome"),
    ]
    channel_results = videos.groupBy("channel_handle").agg(*aggregations)
    table_result = videos.agg(F.lit("table").alias("scope"), *aggregations)
    return channel_results.select(F.lit("channel").alias("scope"), "*").unionByName(
        table_result, allowMissingColumns=True
    )
