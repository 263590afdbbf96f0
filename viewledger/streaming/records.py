"""Incrementally maintained tables over the stream of extracted records.

These queries use no watermark, so late records are never dropped. Rows are selected by extraction
time rather than arrival time, so batch boundaries, arrival order and redelivery have no effect.
State is always an aggregate, so partial aggregation before the shuffle keeps hot keys cheap.
Each query stores its tables and checkpoint under a single `location`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewledger.functions.aggregates import (
    to_hundredths,
    mean_of_hundredths,
    total,
    widen_for_sum,
)
from viewledger.functions.times import hour_start, seconds_between
from viewledger.operators.enrich import with_category, with_engagement
from viewledger.operators.merge import absent_from
from viewledger.operators.records import (
    EXTRACTION_ORDER,
    get_accepted_records,
    normalize,
)
from viewledger.operators.rows import first_per_key
from viewledger.operators.trending import meets_threshold, view_threshold
from viewledger.schemas import (
    BIGINT,
    COUNT_COLUMNS,
    PERCENT,
    TEXT,
    THRESHOLD,
    TIMESTAMP,
    WIDE_INTEGER,
    struct,
)
from viewledger.sources.scratch import checkpointed
from viewledger.sources.tables import TableSet
from viewledger.streaming.runner import start_stream
from viewledger.streaming.sinks import KeyedTable, RunningTotals

LATE_AFTER_SECONDS = 3600

LATEST_COUNTS = struct(
    video_id=TEXT,
    channel_handle=TEXT,
    title=TEXT,
    view_count=BIGINT,
    like_count=BIGINT,
    comment_count=BIGINT,
    first_seen_at=TIMESTAMP,
    last_seen_at=TIMESTAMP,
    peak_views=BIGINT,
)
ALERTS = struct(
    video_id=TEXT,
    record_id=BIGINT,
    channel_handle=TEXT,
    reached_at=TIMESTAMP,
    view_count=BIGINT,
    view_threshold=THRESHOLD,
)
_CATEGORISED_VIDEOS = struct(
    video_id=TEXT, content_category=TEXT, view_count=BIGINT, engagement_rate=PERCENT
)


def latest_counts(records: DataFrame) -> DataFrame:
    """Return each video's latest title and counts, first and last seen times, and peak views."""
    attributes = F.struct("channel_handle", "title", *COUNT_COLUMNS)
    videos = (
        get_accepted_records(records)
        .groupBy("video_id")
        .agg(
            F.max_by(attributes, F.struct(*EXTRACTION_ORDER)).alias("current"),
            F.min("extracted_at").alias("first_seen_at"),
            F.max("extracted_at").alias("last_seen_at"),
            F.max("view_count").alias("peak_views"),
        )
    )
    return videos.select("*", "current.*").select(*LATEST_COUNTS.names)


class LatestCounts:
    """Maintains the result of `latest_counts` as a table."""

    def __init__(self, spark: SparkSession, location: str):
        self.progress = f"{location}/progress"
        self.videos = KeyedTable(spark, f"{location}/videos", LATEST_COUNTS, "video_id")

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query."""
        return start_stream(
            latest_counts(records), self.videos.upsert, self.progress, interval
        )

    def read(self) -> DataFrame:
        """Return per-video counts as of the latest batch."""
        return self.videos.read()


class CategoryDashboard:
    """Maintains video count, total views and mean engagement per category.

    Each batch retracts the previous values of changed videos from the totals and adds their new
    values. A retitled video can thus change category, and unchanged videos are not reaggregated.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.progress = f"{location}/progress"
        self.videos = KeyedTable(
            spark, f"{location}/videos", _CATEGORISED_VIDEOS, "video_id"
        )
        self.sums = RunningTotals(
            spark,
            f"{location}/categories",
            struct(content_category=TEXT),
            dict.fromkeys(
                ["videos", "total_views", "rated", "engagement_hundredths"], total
            ),
            WIDE_INTEGER,
        )

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query."""
        videos = with_engagement(with_category(latest_counts(records))).select(
            *_CATEGORISED_VIDEOS.names
        )
        return start_stream(videos, self._apply, self.progress, interval)

    def read(self) -> DataFrame:
        """Return metrics as of the latest batch. View totals that overflow BIGINT are null."""
        avg_engagement = mean_of_hundredths(
            F.col("engagement_hundredths").cast("double"), F.col("rated")
        )
        non_empty_categories = self.sums.read().filter(F.col("videos") > 0)
        return non_empty_categories.select(
            "content_category",
            *(
                F.col(name).try_cast(BIGINT).alias(name)
                for name in ("videos", "total_views")
            ),
            avg_engagement.alias("avg_engagement"),
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Update the totals before the upsert, because retraction needs the previous video rows.
        batch_df = checkpointed(batch_df)
        previous_df = self.videos.look_up(batch_df)
        self.sums.add(
            self._terms(batch_df, 1).unionByName(self._terms(previous_df, -1)), batch_id
        )
        self.videos.upsert(batch_df, batch_id)

    @staticmethod
    def _terms(videos: DataFrame, sign: int) -> DataFrame:
        return videos.select(
            "content_category",
            F.lit(sign).alias("videos"),
            (widen_for_sum("view_count") * sign).alias("total_views"),
            F.when(F.isnotnull("engagement_rate"), sign).alias("rated"),
            (to_hundredths("engagement_rate") * sign).alias("engagement_hundredths"),
        )


class IngestMonitor:
    """Maintains volume, rejection and latency metrics per extraction hour.

    Only `deliveries` includes redelivered rows. The other counts include each record once, in the
    batch where it first appears.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.progress = f"{location}/progress"
        aggregations = {
            "deliveries": F.max,
            "records": total,
            "rejected": total,
            "late_records": total,
            "max_delay_seconds": F.max,
        }
        key_schema = struct(window_start=TIMESTAMP)
        self.hours = RunningTotals(spark, f"{location}/hours", key_schema, aggregations)

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query."""
        # Each row updates both its per-record state and the hourly rollup, keyed by a null ID.
        exploded_df = normalize(records).select(
            hour_start(F.col("extracted_at")).alias("window_start"),
            F.explode(F.array("record_id", F.lit(None))).alias("record_id"),
            F.isnotnull("reject_reason").alias("rejected"),
            seconds_between(F.col("extracted_at"), F.col("landed_at")).alias("delay"),
            # In a streaming query this is the batch timestamp, which is stable across replays.
            F.current_timestamp().alias("batch_time"),
        )
        delivery_stats = exploded_df.groupBy("window_start", "record_id").agg(
            F.count("*").alias("deliveries"),
            F.max("rejected").alias("rejected"),
            F.max("delay").alias("delay"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        return start_stream(delivery_stats, self._apply, self.progress, interval)

    def read(self) -> DataFrame:
        """Return hourly metrics as of the latest batch."""
        return self.hours.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_new_record = F.col("is_new") & F.isnotnull("record_id")
        updates_df = batch_df.select(
            "window_start",
            "deliveries",
            is_new_record.cast("int").alias("records"),
            (is_new_record & F.col("rejected")).cast("int").alias("rejected"),
            (is_new_record & (F.col("delay") > LATE_AFTER_SECONDS))
            .cast("int")
            .alias("late_records"),
            F.floor("delay").cast("bigint").alias("max_delay_seconds"),
        )
        self.hours.add(updates_df, batch_id)


class TrendingAlerts:
    """Maintains one alert per video, for its earliest record that meets the trending threshold.

    The threshold and the videos already trending are computed from staging when the query first
    starts. This baseline is persisted and reused on restart.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.progress = f"{location}/progress"
        self.baseline = TableSet(spark, f"{location}/baseline")
        self.alerts = KeyedTable(spark, f"{location}/alerts", ALERTS, "video_id")

    def start(
        self,
        records: DataFrame,
        staging: DataFrame,
        now: datetime,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        baseline = self.baseline.read() or self._save_baseline(staging, now)
        threshold = baseline["threshold"].first().view_threshold
        trending_df = get_accepted_records(records).filter(meets_threshold(threshold))
        candidates_df = trending_df.select(
            "video_id", "channel_handle", "view_count", *EXTRACTION_ORDER
        )
        earliest_df = (
            first_per_key(candidates_df, ["video_id"], EXTRACTION_ORDER)
            .withColumnRenamed("extracted_at", "reached_at")
            .withColumn("view_threshold", F.lit(threshold).cast(THRESHOLD))
        )

        def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
            self.alerts.upsert(
                absent_from(batch_df, baseline["trending"], "video_id"), batch_id
            )

        return start_stream(earliest_df, upsert_alerts, self.progress, interval)

    def read(self) -> DataFrame:
        """Return alerts as of the latest batch."""
        return self.alerts.read()

    def _save_baseline(self, staging: DataFrame, now: datetime) -> dict[str, DataFrame]:
        threshold = view_threshold(staging, now)
        threshold_col = F.lit(threshold).cast(THRESHOLD).alias("view_threshold")
        return self.baseline.replace(
            {
                "threshold": staging.sparkSession.range(1, numPartitions=1).select(
                    threshold_col
                ),
                "trending": staging.filter(meets_threshold(threshold)).select(
                    "video_id"
                ),
            }
        )
