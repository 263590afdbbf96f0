"""Predict a video's views and probability of trending from features known at upload time.

The model is a ridge regression of ln(1 + views) on the smoothed channel mean and the video's
duration, title and age. Fitting takes a fixed number of passes; prediction is a column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.categories import CATEGORY_RULES
from viewledger.functions.times import midnight
from viewledger.operators.enrich import with_category, with_length
from viewledger.operators.skew import find_hot_keys, lookup_join
from viewledger.sources.scratch import checkpointed

# Pseudo-count of videos used to smooth each channel's mean towards the global mean.
PRIOR_VIDEOS = 0.7
RIDGE_PENALTY = 0.01
# Round fitted values to mask floating-point differences caused by distributed summation order.
DECIMAL_PLACES = 6


def split_by_publication(
    videos: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Add `log_views` and split videos into those published before `cutoff` and on or after it.

    Videos with no publication date, or a null or negative view count, are dropped.
    """
    valid_videos = videos.filter(F.col("view_count") >= 0).withColumn(
        "log_views", F.log1p("view_count")
    )
    is_before_cutoff = F.col("published_at") < midnight(cutoff)
    return valid_videos.filter(is_before_cutoff), valid_videos.filter(~is_before_cutoff)


@dataclass(frozen=True)
class ViewModel:
    """A fitted view count model. `channels` has one row per channel and stays distributed."""

    now: datetime
    channels: DataFrame
    mean: float
    intercept: float
    weights: tuple[float, ...]
    error: float

    @classmethod
    def fit(cls, train_df: DataFrame, now: datetime) -> ViewModel | None:
        """Fit on videos with `log_views` as of `now`. Return None if there are no such videos."""
        channel_stats = checkpointed(
            train_df.groupBy("channel_handle").agg(
                F.count("*").alias("channel_videos"),
                F.sum(F.col("log_views").cast(f"decimal(18,{DECIMAL_PLACES})")).alias(
                    "channel_sum"
                ),
            )
        )
        total, count = channel_stats.agg(
            F.sum("channel_sum"), F.sum("channel_videos")
        ).first()
        if not count:
            return None
        global_mean = float(total / count)
        # Use a leave-one-out channel mean, so training videos are encoded like unseen ones.
        channel_mean = _smoothed_channel_mean(
            F.col("channel_sum") - F.col("log_views"),
            F.col("channel_videos") - 1,
            global_mean,
        )
        features = {
            f"x{index}": value
            for index, value in enumerate(_features(channel_mean, now))
        }
        examples = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(_build_features(train_df, channel_stats).withColumns(features))
        regression = LinearRegression(
            labelCol="log_views", solver="normal", regParam=RIDGE_PENALTY
        )
        model = regression.fit(checkpointed(examples.select("features", "log_views")))
        return cls(
            now=now,
            channels=channel_stats,
            mean=global_mean,
            intercept=round(model.intercept, DECIMAL_PLACES),
            weights=tuple(
                round(float(weight), DECIMAL_PLACES)
                for weight in model.coefficients.toArray()
            ),
            error=round(model.summary.rootMeanSquaredError, DECIMAL_PLACES),
        )

    def predict(self, videos: DataFrame) -> DataFrame:
        """Add `predicted_log_views` without using the videos' own view counts."""
        channel_mean = _smoothed_channel_mean(
            F.col("channel_sum"), F.col("channel_videos"), self.mean
        )
        terms = zip(_features(channel_mean, self.now), self.weights, strict=True)
        prediction = sum(
            (feature * weight for feature, weight in terms), F.lit(self.intercept)
        )
        return _build_features(videos, self.channels).select(
            *videos.columns,
            F.greatest(prediction, F.lit(0.0)).alias("predicted_log_views"),
        )

    def chance_to_reach(self, threshold: Decimal | None) -> Column:
        """Return the probability of at least `threshold` views, given `predicted_log_views`.

        Residuals are assumed to be logistic, with a standard deviation equal to the training RMSE.
        """
        if threshold is None or threshold <= 0:
            return F.lit(0.0 if threshold is None else 1.0)
        scale = max(self.error * math.sqrt(3) / math.pi, 10**-DECIMAL_PLACES)
        shortfall = math.log1p(threshold) - F.col("predicted_log_views")
        return 1 / (1 + F.exp(shortfall / scale))


def _build_features(videos: DataFrame, channel_stats: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(videos, ["channel_handle"])
    enriched = with_length(with_category(videos)).withColumn(
        "title_length", F.length("title")
    )
    return lookup_join(enriched, channel_stats, hot_keys, spread_by="video_id")


def _smoothed_channel_mean(total: Column, count: Column, global_mean: float) -> Column:
    channel_mean = (total.cast("double") + PRIOR_VIDEOS * global_mean) / (
        count + PRIOR_VIDEOS
    )
    return F.coalesce(channel_mean, F.lit(global_mean))


def _features(channel_mean: Column, now: datetime) -> list[Column]:
    seconds = F.col("duration_seconds")
    age_days = F.greatest(
        F.datediff(F.lit(now.date()), F.to_date("published_at")), F.lit(0)
    )
    features = [
        channel_mean,
        F.log1p(age_days),
        F.log1p(seconds),
        seconds == 0,
        seconds.between(1, 59),
        F.log1p("title_length"),
        *(F.col("content_category") == rule.label for rule in CATEGORY_RULES),
    ]
    return [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
