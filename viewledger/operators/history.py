"""Video change history, derived from repeated channel extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger.operators.ordering import GroupWindow, apply_over_groups
from viewledger.operators.records import (
    EXTRACTION_ORDER,
    get_accepted_records,
    coalesce_aliases,
)
from viewledger.operators.rows import last_per_key
from viewledger.operators.skew import find_hot_keys
from viewledger.schemas import COUNT_COLUMNS

VERSIONED_COLUMNS = ("title", "duration", *COUNT_COLUMNS)
GAIN_COLUMNS = {
    "view_gain": "view_count",
    "like_gain": "like_count",
    "comment_gain": "comment_count",
}


def version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a video's title, duration and counts.

    A version is valid from its first observation until the next version's; `valid_to` is null for
    the current one. Records with the same timestamp are deduplicated, keeping the last to arrive.
    """
    keyed = records.withColumn("video_id", coalesce_aliases("video_id"))
    return apply_over_groups(
        keyed, find_hot_keys(keyed, ["video_id"]), "extracted_at", _versions
    )


def _versions(records: DataFrame, videos: GroupWindow) -> DataFrame:
    accepted = get_accepted_records(records).select(
        "video_id", *EXTRACTION_ORDER, F.struct(*VERSIONED_COLUMNS).alias("state")
    )
    snapshots = last_per_key(
        accepted, ["video_id", "extracted_at"], ["record_id"]
    ).drop("record_id")
    with_change_flag = videos.with_neighbours(
        snapshots, ["state", "extracted_at"]
    ).select(
        *snapshots.columns,
        (~F.col("state").eqNullSafe(F.col("previous.state"))).alias("changed"),
        F.col("next.extracted_at").alias("next_seen_at"),
    )
    numbered = videos.with_running_total(
        with_change_flag, F.col("changed").cast("int"), "version_no"
    )
    versions = (
        numbered.select("*", "state.*")
        .groupBy("video_id", "version_no", *VERSIONED_COLUMNS)
        .agg(
            F.min("extracted_at").alias("valid_from"),
            F.max_by("next_seen_at", "extracted_at").alias("valid_to"),
            F.count("*").alias("sightings"),
        )
    )
    return versions.withColumn("version_no", F.col("version_no").cast("int"))


def daily_gains(records: DataFrame) -> DataFrame:
    """Return each video's latest view count per day and its gains since the previous observed day."""
    accepted = get_accepted_records(records).select(
        "video_id",
        F.to_date("extracted_at").alias("extraction_date"),
        *EXTRACTION_ORDER,
        *COUNT_COLUMNS,
    )
    latest_per_day = last_per_key(
        accepted, ["video_id", "extraction_date"], EXTRACTION_ORDER
    )
    # Each window partition has one row per day, regardless of how often the video is polled.
    window = Window.partitionBy("video_id").orderBy("extraction_date")
    gains = latest_per_day.select(
        "video_id",
        "extraction_date",
        "view_count",
        F.datediff("extraction_date", F.lag("extraction_date").over(window)).alias(
            "days_elapsed"
        ),
        *(
            F.try_subtract(count_column, F.lag(count_column).over(window)).alias(
                gain_column
            )
            for gain_column, count_column in GAIN_COLUMNS.items()
        ),
    )
    return gains.withColumn("views_per_day", F.try_divide("view_gain", "days_elapsed"))
