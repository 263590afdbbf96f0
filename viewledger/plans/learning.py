"""Machine learning queries on the warehouse. Models train on older videos and score newer ones."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.categories import DEFAULT_CATEGORY
from viewledger.functions.times import midnight
from viewledger.models import segments, themes
from viewledger.models.topic_labels import predict_labels
from viewledger.models.views import ViewModel, split_by_publication
from viewledger.operators import records
from viewledger.operators.enrich import with_category, with_engagement, with_length
from viewledger.operators.trending import meets_threshold, view_threshold
from viewledger.plans.defaults import AS_OF
from viewledger.sources.inputs import read_input
from viewledger.sources.scratch import checkpointed

TRAINING_CUTOFF = date(2024, 4, 1)


def forecast_video_views(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Return actual and predicted ln(1 + views) for videos published on or after `cutoff`."""
    train_df, test_df = split_by_publication(
        read_input(spark, data_dir, "core_videos"), cutoff
    )
    model = ViewModel.fit(train_df, now)
    scored_df = (
        model.predict(test_df)
        if model
        else _with_null_column(test_df, "predicted_log_views")
    )
    actual_log_views = F.col("log_views").alias("actual_log_views")
    return scored_df.select("video_id", actual_log_views, "predicted_log_views")


def predict_trending_videos(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Return the trending flag and upload-time probability for videos published since `cutoff`."""
    core_df = read_input(spark, data_dir, "core_videos")
    train_df, test_df = split_by_publication(core_df, cutoff)
    threshold = view_threshold(core_df, now)
    if model := ViewModel.fit(train_df, now):
        scored_df = model.predict(test_df).withColumn(
            "probability", model.chance_to_reach(threshold)
        )
    else:
        scored_df = _with_null_column(test_df, "probability")
    return scored_df.select(
        "video_id", meets_threshold(threshold).alias("is_trending"), "probability"
    )


def classify_video_topic(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict topics from titles for unlabelled videos and those published on or after `cutoff`."""
    raw_df = read_input(spark, data_dir, "video_records")
    accepted_df = records.get_accepted_records(raw_df, keep=["snippet.category_id"])
    videos_df = checkpointed(
        records.latest_per_video(accepted_df, ["title", "published_at", "category_id"])
    )
    is_training_row = F.isnotnull("category_id") & (
        F.col("published_at") < midnight(cutoff)
    )
    train_df = videos_df.filter(is_training_row).withColumnRenamed(
        "category_id", "label"
    )
    return predict_labels(train_df, videos_df.filter(~is_training_row)).select(
        "video_id",
        "category_id",
        F.col("predicted_label").alias("predicted_category_id"),
    )


def segment_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each video a performance segment based on views, engagement and length."""
    core_df = read_input(spark, data_dir, "core_videos")
    return segments.segment_videos(with_engagement(with_length(core_df)))


def discover_title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover new categories and their keywords from titles that match no built-in rule."""
    categorised_df = with_category(read_input(spark, data_dir, "core_videos"))
    return themes.discover_themes(
        categorised_df.filter(F.col("content_category") == DEFAULT_CATEGORY)
    )


def _with_null_column(videos: DataFrame, name: str) -> DataFrame:
    return videos.withColumn(name, F.lit(None).cast("double"))
