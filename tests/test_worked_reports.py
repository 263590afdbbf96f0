"""Tests for the reports, using six videos and hand-computed results.

The test data covers nulls, a tie in views and engagement, and the boundaries of the trending window
and the length buckets. Three videos fall in the window, with 0, 1,000 and 1,000 views, so the
trending threshold is 1,000.
"""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal
from statistics import correlation

import pytest

from tests.building import (
    HOUR,
    NOW,
    MICROSECOND,
    collect_sorted_rows,
    video,
    write_inputs,
)
from tests.comparison import assert_same_rows
from viewledger.operators import trending
from viewledger.plans import enrichment, loading, reporting

EDGE = datetime(2024, 7, 3)
JUNE_END = datetime(2024, 7, 1) - MICROSECOND
SHORT = "Short (<1min)"
MEDIUM = "Medium (1-5min)"
LONG = "Long (5-20min)"
EXTENDED = "Extended (20min+)"
COLUMNS = "channel_handle title published_at duration view_count like_count comment_count".split()
VIDEOS = {
    "a": ("One", "Cats vs dogs", NOW, "PT59S", 1000, 9, 1),
    "b": ("One", "A recipe", EDGE + MICROSECOND, "PT1M", 1000, 10, 0),
    "c": ("Two", "Old TVs", EDGE, "PT5M", 2000, 79, 1),
    "d": ("Two", "Cooking", NOW, "PT20M", 0, 5, 0),
    "e": (None, None, None, None, None, None, None),
    "f" * 11: (None, "Plain", JUNE_END, "PT1H", 10, -1, 0),
}

EXPECTED = {
    reporting.headline_metrics: [(6, 4010, -1.0, 3)],
    reporting.daily_timeline: [
        (date(2024, 6, 30), 10, -1, 0),
        (date(2024, 7, 3), 3000, 89, 1),
        (date(2024, 8, 2), 1000, 14, 1),
    ],
    reporting.monthly_trend: [
        (None, 1, None, None, None, 1),
        (date(2024, 8, 1), 2, 500.0, 7.0, 1.0, 2),
        (date(2024, 7, 1), 2, 1500.0, 44.5, 2.5, 3),
        (date(2024, 6, 1), 1, 10.0, -1.0, -10.0, 4),
    ],
    reporting.category_distribution: [
        ("Challenge", 2, 1 / 3, 1),
        ("Cooking", 2, 1 / 3, 2),
        ("Entertainment", 2, 1 / 3, 3),
    ],
    reporting.category_performance: [
        ("Challenge", 1500.0, 2.5, 75.0),
        ("Cooking", 500.0, 1.0, 75.0),
        ("Entertainment", 10.0, -10.0, -200.0),
    ],
    reporting.length_performance: [
        (SHORT, 2, 2 / 6, 1000.0, 1.0),
        (MEDIUM, 1, 1 / 6, 1000.0, 1.0),
        (LONG, 1, 1 / 6, 2000.0, 4.0),
        (EXTENDED, 2, 2 / 6, 5.0, -10.0),
    ],
    reporting.duration_class_performance: [
        ("Short (Under 10min)", 3, 1000.0, 2.5),
        ("Medium (10min-1hr)", 2, 1000.0, 1.0),
        ("Long (Over 1hr)", 1, 10.0, -10.0),
    ],
    reporting.trending_summary: [(3, 4000 / 3, 2.0, "Challenge")],
    reporting.filter_options: [
        (date(2024, 6, 30), date(2024, 8, 2), ["Challenge", "Cooking", "Entertainment"])
    ],
    reporting.health_status: [(NOW - HOUR, 1.0, 6, 0, 1, 5, 6, "issues", 0.0)],
    reporting.trending_videos_report: [
        ("a", "Cats vs dogs", "1,000", "1.00%", "Challenge"),
        ("b", "A recipe", "1,000", "1.00%", "Cooking"),
        ("c", "Old TVs", "2,000", "4.00%", "Challenge"),
    ],
    reporting.channel_scorecard: [
        ("One", 2, 2000, 1000.0, 1.0, 2, NOW, 1),
        ("Two", 2, 2000, 1000.0, 4.0, 1, NOW, 1),
        (None, 2, 10, 10.0, -10.0, 0, JUNE_END, 3),
    ],
    reporting.channel_top_videos: [
        ("a", "One", 1, "Cats vs dogs", 1000, 0.5),
        ("b", "One", 2, "A recipe", 1000, 0.5),
        ("c", "Two", 1, "Old TVs", 2000, 1.0),
        ("d", "Two", 2, "Cooking", 0, 0.0),
        ("f" * 11, None, 1, "Plain", 10, 1.0),
        ("e", None, 2, None, None, None),
    ],
    reporting.views_engagement_correlation: [
        (
            "all",
            4,
            correlation([*map(math.log, [1000, 1000, 2000, 10])], [1, 1, 4, -10]),
            1.0,
        ),
        ("Challenge", 2, 1.0, 1.0),
        ("Cooking", 1, None, None),
        ("Entertainment", 1, None, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    rows = [
        video(video_id, **dict(zip(COLUMNS, values)))
        for video_id, values in VIDEOS.items()
    ]
    return write_inputs(
        tmp_path_factory.mktemp("six"), core_videos=rows, staging_videos=rows
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_report_returns_expected_rows(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir).collect(), EXPECTED[query])


@pytest.mark.parametrize(
    ("query", "chosen", "order"),
    [
        (reporting.newest_first, "true", "eadbcf"),
        (reporting.top_by_views, "true", "cabfde"),
        (reporting.top_by_engagement, "null_order = 'first'", "edcabf"),
        (reporting.top_by_engagement, "null_order = 'last'", "cabfde"),
    ],
)
def test_ranking_order(spark, data_dir, query, chosen, order):
    ranked_rows = query(spark, data_dir).filter(chosen).orderBy("place").collect()
    assert "".join(row.video_id[0] for row in ranked_rows) == order


def test_date_filter_includes_entire_last_day(spark, data_dir):
    assert collect_sorted_rows(
        reporting.filtered_videos(spark, data_dir), "video_id"
    ) == [("f" * 11,)]


def test_top_trending_category_breaks_ties_alphabetically(spark, tmp_path):
    rows = [video("a", title="Travel"), video("b", title="Gaming")]
    summary_df = reporting.trending_summary(
        spark, write_inputs(tmp_path, core_videos=rows)
    )
    assert collect_sorted_rows(summary_df, "trending_videos", "top_category") == [
        (2, "Gaming")
    ]


def test_rollup_counts_distinct_channels_per_subtotal(spark, data_dir):
    rollup_df = reporting.dashboard_rollup(spark, data_dir)
    assert collect_sorted_rows(
        rollup_df.filter("content_category = 'all' AND video_length_category = 'all'")
    ) == [
        ("2024-06", "all", "all", 1, 10, 0, -10.0),
        ("2024-07", "all", "all", 2, 3000, 2, 2.5),
        ("2024-08", "all", "all", 2, 1000, 2, 1.0),
        ("all", "all", "all", 6, 4010, 2, -1.0),
        ("unknown", "all", "all", 1, 0, 0, None),
    ]


@pytest.mark.parametrize("days_per_scan", [1000, 17])
def test_backfill_uses_videos_published_by_noon_each_day(
    spark, data_dir, monkeypatch, days_per_scan
):
    monkeypatch.setattr(trending, "BACKFILL_DAYS_PER_SCAN", days_per_scan)
    backfill_df = enrichment.trending_threshold_backfill(
        spark, data_dir, first_day=date(2024, 6, 30)
    )
    assert [tuple(row)[1:] for row in backfill_df.orderBy("as_of_date").collect()] == [
        (0, None, 0),
        *[(1, Decimal(10), 1)] * 2,
        *[(3, Decimal(1800), 1)] * 28,
        *[(2, Decimal(1900), 1)] * 2,
        (3, Decimal(1000), 3),
    ]


def test_view_share_handles_totals_exceeding_bigint_range(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, core_videos=[video(video_id, view_count=2**62) for video_id in "ab"]
    )
    assert (
        collect_sorted_rows(reporting.channel_top_videos(spark, data_dir), "view_share")
        == [(0.5,)] * 2
    )


def test_reconciliation_uses_null_safe_comparison(spark, tmp_path):
    unchanged_row = video("same", title=None)
    reloaded_row = unchanged_row | {"loaded_at": None}
    data_dir = write_inputs(
        tmp_path,
        staging_videos=[
            unchanged_row,
            video("a", title=None, view_count=990),
            video("b"),
            video("c"),
        ],
        core_videos=[reloaded_row, video("a"), video("B"), video("c", view_count=None)],
    )
    assert collect_sorted_rows(
        loading.staging_core_reconciliation(spark, data_dir)
    ) == [
        ("B", "only_core", [], None),
        ("a", "changed", ["title", "view_count"], -10),
        ("b", "only_staging", [], None),
        ("c", "changed", ["view_count"], None),
    ]
