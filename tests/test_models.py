"""Tests for model accuracy on held-out videos and behaviour on edge cases."""

from __future__ import annotations

import math
from datetime import datetime
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import (
    make_df,
    collect_as_dict,
    collect_sorted_rows,
    video,
    write_inputs,
)
from viewledger.models.segments import segment_videos
from viewledger.models.themes import discover_themes
from viewledger.models.topic_labels import predict_labels
from viewledger.models.views import split_by_publication
from viewledger.operators.enrich import with_engagement, with_length
from viewledger.plans import learning
from viewledger.schemas import CORE_VIDEOS
from viewledger.sources.inputs import read_input

OLD = datetime(2023, 1, 1)
QUERIES = [
    learning.forecast_video_views,
    learning.predict_trending_videos,
    learning.classify_video_topic,
    learning.segment_videos,
    learning.discover_title_topics,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("query", QUERIES[:4])
def test_edge_case_predictions_are_partition_independent(
    spark, crowded_spark, awkward_dir, query
):
    rows = collect_sorted_rows(query(spark, awkward_dir))
    assert rows and all(
        isinstance(row[-1], str) or math.isfinite(row[-1]) for row in rows
    )
    assert collect_sorted_rows(query(crowded_spark, awkward_dir)) == rows


def test_forecast_outperforms_mean_baseline(spark, sample_dir):
    core_df = read_input(spark, sample_dir, "core_videos")
    train_df, test_df = split_by_publication(core_df, learning.TRAINING_CUTOFF)
    train_mean = train_df.agg(F.avg("log_views")).first()[0]
    scored = learning.forecast_video_views(spark, sample_dir).toPandas()
    mae = (scored.actual_log_views - scored.predicted_log_views).abs().mean()
    assert len(scored) == test_df.count()
    assert mae <= 0.7 * (scored.actual_log_views - train_mean).abs().mean()


def test_trending_probabilities_are_discriminative_and_calibrated(spark, sample_dir):
    scored = learning.predict_trending_videos(spark, sample_dir).toPandas()
    positives, negatives = (
        scored.probability[scored.is_trending == flag] for flag in (True, False)
    )
    assert np.greater.outer(positives.to_numpy(), negatives.to_numpy()).mean() >= 0.85
    assert scored.probability.between(0, 1).all()
    assert scored.probability.mean() == pytest.approx(
        scored.is_trending.mean(), abs=0.04
    )


@pytest.mark.parametrize("training", [0, 1, 2, 30])
def test_forecast_has_no_target_leakage(spark, tmp_path, training):
    rows = [
        video(f"old{n}", published_at=OLD, view_count=n**3) for n in range(training)
    ]
    rows += [video("low", view_count=0, like_count=0), video("high", view_count=10**9)]
    scored_df = learning.forecast_video_views(
        spark, write_inputs(tmp_path, core_videos=rows)
    )
    predictions = collect_as_dict(scored_df, "video_id", "predicted_log_views")
    assert predictions["low"] == predictions["high"]
    assert math.isfinite(predictions["low"]) if training else predictions["low"] is None


def test_topic_classifier_meets_accuracy_threshold(spark, sample_dir):
    scored = learning.classify_video_topic(spark, sample_dir).toPandas().dropna()
    assert (scored.category_id == scored.predicted_category_id).mean() >= 0.55


@pytest.mark.parametrize("session_name", ["spark", "crowded_spark"])
def test_topic_classifier_matches_tokens_case_insensitively(request, session_name):
    session = request.getfixturevalue(session_name)
    examples = [("the soup", "food")] * 30 + [("the straße", "travel")] * 20
    train_df = make_df(session, examples, "title string, label string")
    expected = {
        "THE STRASSE": "travel",
        "Soup!": "food",
        "unheard of": "food",
        "": "food",
    }
    videos_df = make_df(
        session, enumerate([*expected, None]), "video_id int, title string"
    )
    predictions_df = predict_labels(train_df, videos_df)
    assert collect_as_dict(predictions_df, "title", "predicted_label") == {
        **expected,
        None: "food",
    }


def test_segments_are_compact_and_independent_of_row_order(spark, sample_dir):
    segmented_df = learning.segment_videos(spark, sample_dir)
    videos = segmented_df.toPandas()
    features = videos.filter(like="log_")
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(videos.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == videos.segment).mean() >= 0.98
    assert (
        distances[videos.index, videos.segment].sum()
        <= 0.45 * (features**2).to_numpy().sum()
    )

    reordered_df = read_input(spark, sample_dir, "core_videos").repartition(5, "title")
    assert collect_sorted_rows(
        segment_videos(with_engagement(with_length(reordered_df)))
    ) == collect_sorted_rows(segmented_df)


@pytest.mark.parametrize(
    ("views", "segments"), [([5, 5], [0, 0]), ([9, 5, 5, 70], [1, 0, 0, 2])]
)
def test_fewer_points_than_segments(spark, views, segments):
    rows = [(index, count, 1, 60) for index, count in enumerate(views)]
    schema = (
        "video_id int, view_count bigint, engagement_rate int, duration_seconds int"
    )
    segmented_df = segment_videos(make_df(spark, rows, schema))
    assert collect_as_dict(segmented_df, "video_id", "segment") == dict(
        enumerate(segments)
    )


def test_discover_themes_finds_subjects_and_ignores_boilerplate(spark):
    subjects = [
        ["soup", "noodle", "broth"],
        ["кошка", "собака", "пони"],
        ["lathe", "anvil", "saw"],
    ]
    templates = [
        "why this {} needs a {}",
        "my first {} and the {}",
        "one {}, one {}, no plan",
    ]
    rng = Random(0)
    # Synthetic titles: each channel covers a single subject.
    rows = [
        video(
            str(n),
            channel_handle=str(n % 60),
            title=rng.choice(templates).format(*rng.sample(subjects[n % 3], 2)),
        )
        for n in range(1200)
    ]
    themes = discover_themes(
        make_df(spark, rows, CORE_VIDEOS), themes=3, keywords=3
    ).collect()
    assert sorted(sorted(theme.keywords) for theme in themes) == sorted(
        map(sorted, subjects)
    )
    assert [theme.videos for theme in themes] == [400] * 3


def test_discover_themes_finds_rare_theme_in_large_vocabulary(spark):
    # Synthetic titles: 2,197 filler words are shared across all channels.
    fillers = ["".join(letters) for letters in product("abcdefghijklm", repeat=3)] * 80
    subjects = [
        ["soup", "noodle", "broth"],
        ["lathe", "anvil", "saw"],
        ["oboe", "tuba", "viola"],
    ]
    rng = Random(0)
    rng.shuffle(fillers)
    rows = []
    for n in range(3000):
        subject = subjects[2 if n % 100 < 4 else n % 2]
        title = " ".join([*fillers[n::3000], rng.choice(subject)])
        rows.append(video(str(n), channel_handle=str(n % 100), title=title))
    themes = discover_themes(
        make_df(spark, rows, CORE_VIDEOS), themes=3, keywords=3
    ).collect()
    assert sorted(sorted(theme.keywords) for theme in themes) == sorted(
        map(sorted, subjects)
    )
    assert sorted(theme.videos for theme in themes) == [120, 1440, 1440]


def test_discover_themes_returns_no_rows_for_single_channel(spark):
    assert (
        discover_themes(make_df(spark, [video("a")] * 5, CORE_VIDEOS)).collect() == []
    )
