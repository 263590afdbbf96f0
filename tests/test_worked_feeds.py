"""Tests for queries on responses and raw records, using small inputs and hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.building import (
    DAY,
    NOW,
    MICROSECOND,
    envelope,
    make_extract_file,
    collect_as_dict,
    raw,
    record,
    collect_sorted_rows,
    write_inputs,
)
from viewledger.plans import extracts, quality

MIDNIGHT = datetime(2024, 8, 2)
YESTERDAY = date(2024, 8, 1)
TODAY = date(2024, 8, 2)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_inputs(tmp_path, **tables))


def test_file_validation_assigns_first_matching_status(run):
    contents = [
        "",
        envelope(raw("a"), {"video_id": "a"}, raw(None)) | {"total_videos": 9},
        envelope() | {"total_videos": None},
        [],
        envelope(raw("a"), raw("A")),
    ]
    files = [make_extract_file(n, content) for n, content in enumerate(contents)]
    assert collect_sorted_rows(
        run(extracts.validate_extract_files, extract_files=files)
    ) == [
        (0, "unreadable", None, 0, 0, 0, "unreadable"),
        (1, "envelope", 9, 3, 2, 1, "bad_records"),
        (2, "envelope", None, 0, 0, 0, "count_mismatch"),
        (3, "list", None, 0, 0, 0, "empty"),
        (4, "envelope", 2, 2, 0, 0, "ok"),
    ]


VIEW_SNAPSHOTS = [
    record(record_id, "a", views=views, extracted_at=extracted_at)
    for record_id, views, extracted_at in [
        (9, "10", MIDNIGHT - 3 * DAY),
        (1, "10", MIDNIGHT - DAY),
        (2, "99", MIDNIGHT - MICROSECOND),
        (3, "30", MIDNIGHT - MICROSECOND),
        (4, "10", MIDNIGHT),
        (5, "many", NOW),
    ]
]


def test_reverting_to_earlier_values_creates_new_version(run):
    history_df = run(extracts.video_version_history, video_records=VIEW_SNAPSHOTS * 2)
    assert collect_sorted_rows(
        history_df, "version_no", "view_count", "valid_from", "valid_to", "sightings"
    ) == [
        (1, 10, MIDNIGHT - 3 * DAY, MIDNIGHT - MICROSECOND, 2),
        (2, 30, MIDNIGHT - MICROSECOND, MIDNIGHT, 1),
        (3, 10, MIDNIGHT, None, 1),
    ]


def test_daily_view_gains_compare_consecutive_end_of_day_records(run):
    assert collect_sorted_rows(
        run(extracts.daily_view_gains, video_records=VIEW_SNAPSHOTS * 2)
    ) == [
        ("a", date(2024, 7, 30), 10, None, None, None, None, None),
        ("a", YESTERDAY, 30, 2, 20, 0, 0, 10.0),
        ("a", TODAY, 10, 1, -20, 0, 0, -20.0),
    ]


def test_raw_record_checks_validate_unparsed_strings(run):
    rows = [
        *[record(1, "a", views=" 1", likes="+" + "9" * 30, comments=None)] * 3,
        record(2, "a", extract_id=1, like_count="010", published_at="2023-02-29"),
        record(3, None, extract_id=1, comments="", published_at="2024-02-29 or so"),
        record(4, None, extract_id=1, published_at=None),
    ]
    assert collect_sorted_rows(run(quality.raw_record_checks, video_records=rows)) == [
        ("comments_integer", 1, "fail"),
        ("date_format", 1, "fail"),
        ("duplicate_id", 1, "fail"),
        ("likes_integer", 0, "pass"),
        ("missing_id", 2, "fail"),
        ("redelivered", 1, "warn"),
        ("spelling_conflict", 1, "warn"),
        ("views_integer", 1, "fail"),
    ]


def test_prior_week_window_covers_previous_seven_calendar_days(run):
    ages = [(8, None), (7, None), (7, "a"), (1, "a"), (1, "a"), (0, None)]
    rows = [
        record(n, video_id, extracted_at=NOW - days * DAY)
        for n, (days, video_id) in enumerate(ages)
    ]
    trend_df = run(quality.quality_daily_trend, video_records=rows * 2)
    assert trend_df.count() == 4 * 5
    assert collect_sorted_rows(
        trend_df.filter("reject_reason = 'missing_id'").drop("reject_reason")
    ) == [
        (date(2024, 7, 25), 1, 1, 1.0, None),
        (date(2024, 7, 26), 2, 1, 0.5, 1.0),
        (YESTERDAY, 2, 0, 0.0, 2 / 3),
        (TODAY, 1, 1, 1.0, 0.25),
    ]


def test_channel_is_stale_only_after_more_than_one_day(run):
    ages = [
        ("a", DAY),
        ("a", DAY),
        ("a", 3 * DAY),
        ("a", 7 * DAY),
        ("b", 2 * DAY),
        (None, DAY),
    ]
    rows = [
        record(n, None, channel_handle=handle, extracted_at=NOW - age)
        for n, (handle, age) in enumerate([*ages, ("c", 2 * DAY + MICROSECOND)])
    ]
    freshness_df = run(quality.channel_freshness, video_records=rows)
    outcomes = collect_as_dict(freshness_df, "channel_handle", "outcome")
    assert outcomes == {"a": "pass", "b": "warn", "c": "fail"}
    assert collect_sorted_rows(freshness_df)[0] == ("a", 4, NOW - DAY, 3, 4, 3, "pass")
