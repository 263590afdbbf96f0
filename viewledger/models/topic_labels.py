"""Predict uploaders' topic labels from titles with naive Bayes.

The model is a table of weights per word and label. Training and scoring use joins and
aggregations, so there is no limit on the vocabulary size or the number of labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.words import distinct_words
from viewledger.operators.skew import find_hot_keys, fits_broadcast, lookup_join
from viewledger.sources.scratch import checkpointed

# Pseudo-count of titles used to smooth each word's label distribution towards the label priors.
PRIOR_TITLES = 10


def predict_labels(train_df: DataFrame, videos: DataFrame) -> DataFrame:
    """Train on the `label`s in `train_df` and add `predicted_label` to `videos` based on `title`.

    Titles with no known words get the most frequent label. If `train_df` is empty, it is null.
    """
    label_counts = checkpointed(
        train_df.groupBy("label").agg(F.count("*").alias("titles"))
    )
    total_titles, most_frequent = label_counts.agg(
        F.sum("titles"), F.max(F.struct("titles", "label"))
    ).first()
    if not total_titles:
        return videos.withColumn("predicted_label", F.lit(None).cast("string"))

    weights = checkpointed(_compute_word_weights(train_df, label_counts, total_titles))
    words = _words(videos, "video_id")
    if fits_broadcast(weights):
        weighted_words = words.join(F.broadcast(weights), "word")
    else:
        weighted_words = lookup_join(
            words, weights, find_hot_keys(words, ["word"]), "video_id"
        )
    scores = (
        weighted_words.filter(F.isnotnull("label"))
        .groupBy("video_id", "label", "prior")
        .agg((F.col("prior") + F.sum("weight")).alias("score"))
    )
    best_labels = scores.groupBy("video_id").agg(
        F.max(F.struct("score", "label")).alias("best")
    )
    # Labels with no matching words score only their prior, so only the most frequent one can win.
    baseline = F.struct(
        _fixed_point_log(F.lit(most_frequent.titles / total_titles)).alias("score"),
        F.lit(most_frequent.label).alias("label"),
    )
    prediction = F.greatest("best", baseline)["label"].alias("predicted_label")
    return videos.join(best_labels, "video_id", "left").select(
        *videos.columns, prediction
    )


def _compute_word_weights(
    train_df: DataFrame, label_counts: DataFrame, total_titles: int
) -> DataFrame:
    """Return the label's log `prior` and the word's `weight` for each observed word-label pair."""
    word_counts = _words(train_df, "label").groupBy("word", "label").count()
    label_prior = F.col("titles") / total_titles
    return word_counts.join(label_counts, "label").select(
        "word",
        "label",
        _fixed_point_log(label_prior).alias("prior"),
        _fixed_point_log(1 + F.col("count") / (PRIOR_TITLES * label_prior)).alias(
            "weight"
        ),
    )


def _words(videos: DataFrame, key_column: str) -> DataFrame:
    words = videos.select(
        key_column, F.explode(distinct_words(F.col("title"))).alias("word")
    )
    return words.withColumn("word", F.xxhash64("word"))


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log in integer millionths, so scores don't depend on summation order."""
    return (F.log(value) * 1_000_000).cast("bigint")
