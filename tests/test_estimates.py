"""Tests that approximate aggregates and samples are within tolerance of the exact results."""

from __future__ import annotations

from datetime import datetime
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.building import NOW, collect_sorted_rows
from viewledger.functions.times import timestamp
from viewledger.operators import estimates, statistics
from viewledger.plans import enrichment, quality, reporting
from viewledger.sources.inputs import read_input

parametrize_data_dirs = pytest.mark.parametrize(
    "data", ["sample_dir", "awkward_dir", "empty_dir"]
)


@parametrize_data_dirs
def test_view_percentiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    videos = (
        read_input(spark, data_dir, "staging_videos")
        .filter("view_count IS NOT NULL")
        .collect()
    )
    recent = [
        v for v in videos if v.published_at and v.published_at > datetime(2024, 7, 3)
    ]
    actual = enrichment.approx_trending_threshold(spark, data_dir).collect()
    assert len(actual) == 6
    for scope, percent, count, estimate in actual:
        views = [
            video.view_count for video in (recent if scope == "recent" else videos)
        ]
        assert count == len(views)
        assert estimate in (views or [None])
        assert sum(v < estimate for v in views) <= (percent / 100 + 0.001) * count + 1
        assert sum(v <= estimate for v in views) >= (percent / 100 - 0.001) * count - 1


def test_view_percentiles_when_input_exceeds_sketch_size(spark):
    size, base = 1_000_000, 2**60
    videos_df = spark.range(base, base + size).select(
        F.col("id").alias("view_count"), timestamp(NOW).alias("published_at")
    )
    for row in estimates.estimate_view_percentiles(videos_df, NOW).collect():
        assert (row.view_estimate - base) / size == pytest.approx(
            row.pct / 100, abs=0.001
        )


@parametrize_data_dirs
def test_coverage_is_exact_at_low_cardinality(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = [
        (r.extracted_at.date(), r.video_id if r.id is None else r.id, r.channel_handle)
        for r in read_input(spark, data_dir, "video_records").collect()
    ]
    expected = [
        (
            target_day,
            sum(day == target_day for day, _, _ in rows),
            len({video for day, video, _ in rows if day == target_day} - {None}),
            len({handle for day, _, handle in rows if day == target_day} - {None}),
            len(
                {video for day, video, _ in rows if 0 <= (target_day - day).days < 7}
                - {None}
            ),
        )
        for target_day in {day for day, _, _ in rows}
    ]
    assert collect_sorted_rows(
        quality.approx_distinct_videos(spark, data_dir)
    ) == sorted(expected, key=repr)


def test_high_cardinality_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    records_df = spark.range(300_000).select(
        F.col("id").cast("string"),
        F.lit(None).cast("string").alias("video_id"),
        F.lit("Channel").alias("channel_handle"),
        F.date_add(timestamp(NOW), (F.col("id") % 3).cast("int")).alias("extracted_at"),
    )
    baseline = collect_sorted_rows(
        estimates.estimate_coverage(records_df).drop("deliveries")
    )
    for days, (_, videos, _, week_videos) in enumerate(baseline, 1):
        assert (videos, week_videos) == pytest.approx(
            (100_000, days * 100_000), rel=0.05
        )
    duplicated_df = records_df.union(records_df).repartition(5)
    assert (
        collect_sorted_rows(
            estimates.estimate_coverage(duplicated_df).drop("deliveries")
        )
        == baseline
    )


@parametrize_data_dirs
def test_stratified_sample_is_representative_of_each_category(spark, request, data):
    data_dir = request.getfixturevalue(data)
    points_df = reporting.performance_points(spark, data_dir)
    candidates = points_df.filter("engagement_rate IS NOT NULL").collect()
    sample = reporting.performance_points_sample(spark, data_dir).collect()
    assert {row.video_id for row in sample} <= {row.video_id for row in candidates}
    for category in {row.content_category for row in candidates}:
        views = [
            row.view_count for row in candidates if row.content_category == category
        ]
        stratum = [row for row in sample if row.content_category == category]
        assert (
            len({row.video_id for row in stratum})
            == len(stratum)
            == min(len(views), 200)
        )
        assert sum(row.weight for row in stratum) == pytest.approx(len(views))
        share = sum(row.view_count > median(views) for row in stratum) / len(stratum)
        assert share == pytest.approx(
            sum(v > median(views) for v in views) / len(views), abs=0.15
        )
    resampled_df = statistics.sample_points(points_df.repartition(5, "title"))
    assert collect_sorted_rows(resampled_df) == sorted(map(tuple, sample), key=repr)
