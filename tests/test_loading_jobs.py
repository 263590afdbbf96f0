"""Tests for load and maintenance jobs: output, failure recovery and idempotency."""

from __future__ import annotations

import csv
from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.building import (
    DAY,
    NOW,
    MICROSECOND,
    envelope,
    make_extract_file,
    make_df,
    collect_as_dict,
    raw,
    record,
    collect_sorted_rows,
    corrupt_files,
    video,
    write_inputs,
)
from viewledger.jobs import load, staging
from viewledger.jobs.core import AuditedCore, extend_core, rebuild_core, upsert_core
from viewledger.jobs.dashboard import publish_dashboard
from viewledger.jobs.export import export_csv
from viewledger.jobs.layout import MonthlyCore
from viewledger.jobs.retention import FileStore, RecordStore
from viewledger.operators import records
from viewledger.operators.enrich import with_analytics
from viewledger.operators.reports import filter_by_publication_date
from viewledger.plans.defaults import get_or_create_warehouse
from viewledger.plans.extracts import read_extract_files
from viewledger.schemas import CORE_VIDEOS, EXTRACT_FILES, STAGING_VIDEOS, VIDEO_RECORDS
from viewledger.sources.tables import Table, TableSet, read_table
from viewledger.sources.warehouse import Warehouse

# The third file is intentionally truncated.
FILES = [
    make_extract_file(1, envelope(raw("a", views="1"), raw("a", views="2"))),
    make_extract_file(2, envelope(raw("b", views="3"), raw("c", views="many"))),
    make_extract_file(3, '{"videos": [{"id": "d"'),
    make_extract_file(4, [raw("a", views="4"), raw("b", views="5")]),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_file_loads_are_atomic_and_idempotent(spark, warehouse):
    for _ in range(2):
        staging.load_files(make_df(spark, FILES, EXTRACT_FILES), warehouse)
    staging_df = warehouse.staging.read()
    assert collect_sorted_rows(
        staging_df, "video_id", "channel_handle", "view_count", "source_file_id"
    ) == [
        ("a", "Channel", 1, 1),
        ("b", None, 5, 4),
    ]
    assert collect_sorted_rows(
        warehouse.rejected_files.read(), "file_id", "reject_reason", "content"
    ) == [
        (2, "bad_count", FILES[1]["content"]),
        (3, "unreadable", FILES[2]["content"]),
    ]


@pytest.mark.parametrize("from_folder", [False, True])
def test_unreadable_files_are_reported(spark, tmp_path, caplog, from_folder):
    for file in FILES:
        (tmp_path / file["file_name"]).write_text(file["content"])
    input_glob = str(tmp_path / "*.json") if from_folder else None
    data_dir = write_inputs(
        tmp_path / "data", extract_files=[] if from_folder else FILES
    )
    report_path = str(tmp_path / "report")
    assert read_extract_files(spark, data_dir, report_path, input_glob).count() == 6
    assert collect_sorted_rows(
        read_table(spark, report_path, EXTRACT_FILES), "file_name"
    ) == [("extract_3.json",)]
    assert "1 extract files are unreadable" in caplog.text


@pytest.mark.parametrize("stopped_table", ["rejected_files", "staging", "core"])
def test_rerun_completes_load_interrupted_before_commit(
    spark, warehouse, monkeypatch, stopped_table
):
    def fail_publish(_folders):
        raise InterruptedError

    files_df = make_df(spark, FILES, EXTRACT_FILES)
    warehouse.create()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(getattr(warehouse, stopped_table), "_publish", fail_publish)
        load.load_warehouse(files_df, warehouse, NOW)
    assert warehouse.read_core().isEmpty()

    report_df = load.load_warehouse(files_df, warehouse, NOW)
    assert collect_sorted_rows(warehouse.read_core(), "video_id", "view_count") == [
        ("a", 1),
        ("b", 5),
    ]
    assert warehouse.rejected_files.read().count() == 2
    assert collect_as_dict(report_df, "check_name", "outcome")["overall"] == "fail"
    assert collect_sorted_rows(warehouse.quality_report.read()) == collect_sorted_rows(
        report_df
    )


def test_incremental_load_matches_rebuild_without_rewriting_settled_rows(
    spark, tmp_path
):
    staging_rows = [video(f"v{n}", view_count=10 * n) for n in range(100)]
    data_dir = write_inputs(
        tmp_path, staging_videos=staging_rows, core_videos=[video("a"), video("b")]
    )
    incremental, rebuilt = (
        get_or_create_warehouse(spark, data_dir, str(tmp_path / n)) for n in "er"
    )

    def load_and_compare(**views_by_id):
        rows = [
            video(video_id, view_count=count) for video_id, count in views_by_id.items()
        ]
        appended_df = rebuilt.staging.append(
            make_df(spark, rows, rebuilt.staging.schema)
        )
        rebuild_core(rebuilt, NOW)
        extend_core(incremental, incremental.staging.append(appended_df), NOW)
        assert collect_sorted_rows(incremental.read_core()) == collect_sorted_rows(
            rebuilt.read_core()
        )
        return {
            path for path in incremental.core.read().inputFiles() if "=settled" in path
        }

    settled_files = load_and_compare()
    assert settled_files < load_and_compare(a=5000, c=5000, d=5000)
    assert settled_files.isdisjoint(
        load_and_compare(**{f"ignored{n}": 0 for n in range(2000)})
    )


@pytest.mark.parametrize(("refresh", "views"), [(False, 1), (True, 2)])
def test_record_loads_quarantine_invalid_rows_and_are_idempotent(
    spark, warehouse, refresh, views
):
    rows = [
        record(1, "a", views="1"),
        record(2, "a", views="2"),
        record(3, "a", views="1,204"),
    ]
    for _ in range(2):
        staging.load_records(
            make_df(spark, rows * 2, VIDEO_RECORDS), warehouse, refresh
        )
    assert collect_sorted_rows(warehouse.staging.read(), "video_id", "view_count") == [
        ("a", views)
    ]
    rejected_df = warehouse.rejected_records.read()
    assert collect_sorted_rows(rejected_df, "record_id", "views", "reject_reason") == [
        (3, "1,204", "bad_count")
    ]


def test_late_arriving_record_does_not_overwrite_newer_data(spark, warehouse):
    for record_id, views, action in [
        (5, 5, "inserted"),
        (4, 5, "kept"),
        (6, 6, "updated"),
    ]:
        batch_df = make_df(
            spark, [record(record_id, "a", views=str(record_id))], VIDEO_RECORDS
        )
        refreshed_df = staging.load_records(batch_df, warehouse, refresh=True)
        assert collect_sorted_rows(refreshed_df, "view_count", "action") == [
            (views, action)
        ]


def extracted(file_id, days_ago):
    """Build a file extracted `days_ago` days ago, with one video whose view count is `days_ago`."""
    extraction_date = (NOW - days_ago * DAY).isoformat()
    content = envelope(raw("a", views=str(days_ago))) | {
        "extraction_date": extraction_date
    }
    return make_extract_file(file_id, content)


@pytest.mark.parametrize("loads", [[[1, 2]], [[1], [2]], [[2], [1]]])
def test_late_arriving_file_does_not_overwrite_newer_extraction(
    spark, warehouse, loads
):
    files = {1: extracted(1, days_ago=2), 2: extracted(2, days_ago=5)}
    for file_ids in loads:
        batch_df = make_df(spark, map(files.get, file_ids), EXTRACT_FILES)
        staging.load_files(batch_df, warehouse, refresh=True)
    assert collect_sorted_rows(
        warehouse.staging.read(), "view_count", "source_time"
    ) == [(2, NOW - 2 * DAY)]


def test_files_and_records_are_both_ranked_by_source_time(spark, warehouse):
    initial_record = record(1, "a", views="3", extracted_at=NOW - 3 * DAY)
    staging.load_records(
        make_df(spark, [initial_record], VIDEO_RECORDS), warehouse, refresh=True
    )
    undated = make_extract_file(3, [raw("a", views="0")])
    for file, views in [
        (extracted(1, days_ago=4), 3),
        (extracted(2, days_ago=2), 2),
        (undated, 0),
    ]:
        staging.load_files(
            make_df(spark, [file], EXTRACT_FILES), warehouse, refresh=True
        )
        assert collect_sorted_rows(warehouse.staging.read(), "view_count") == [(views,)]


def test_read_core_uses_updated_publication_dates_and_prunes_partitions(
    spark, tmp_path
):
    june, july = NOW - 40 * DAY, NOW - 10 * DAY
    before = {
        "moved in": june,
        "moved out": july,
        "dated": None,
        "undated": july,
        "unstaged": july,
    }
    after = {"moved in": july, "moved out": june, "dated": july, "undated": None}
    core_rows, staging_rows = (
        [video(n, published_at=ts) for n, ts in d.items()] for d in (before, after)
    )
    data_dir = write_inputs(
        tmp_path / "data", staging_videos=staging_rows, core_videos=core_rows
    )
    warehouse = get_or_create_warehouse(spark, data_dir, str(tmp_path))

    def read_video_ids(start_date, end_date):
        return {
            row.video_id for row in warehouse.read_core(start_date, end_date).collect()
        }

    assert read_video_ids(july.date(), july.date()) == {
        "moved out",
        "undated",
        "unstaged",
    }
    rebuild_core(warehouse, NOW)
    assert warehouse.read_core().count() == 5
    corrupt_files(
        f
        for f in tmp_path.glob("core/**/*.parquet")
        if not f.parent.name.endswith("2024-07-01")
    )
    assert read_video_ids(july.date(), july.date()) == {"moved in", "dated", "unstaged"}
    assert read_video_ids(date(2024, 7, 31), date(2024, 7, 1)) == set()


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    titles = [
        None,
        "",
        "null",
        '"',
        '""',
        " a, b ",
        "\\",
        '\\"',
        "#x",
        "a\nb\r\nc\r",
        "\r",
        "\t",
    ]
    titles += ["🎬", "﻿", '\x00"\x00', "\\N"]
    rows = [
        video(f"{title}", title=title, published_at=NOW + MICROSECOND)
        for title in titles
    ]
    core_df = with_analytics(make_df(spark, rows, CORE_VIDEOS), NOW).coalesce(1)
    for _ in range(2):
        exported_df = export_csv(core_df, str(tmp_path))
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(
        core_df, *exported_df.columns
    )
    with open(max(tmp_path.glob("*/*.csv")), newline="", encoding="utf-8") as file:
        csv_rows = [(row["title"], row["published_at"]) for row in csv.DictReader(file)]
    assert csv_rows == [(title or "", "2024-08-02T12:00:00.000001") for title in titles]


def test_strict_normalize_raises_on_invalid_record(spark):
    rows = [record(1, "a"), record(2, "b", published_at="soon")]
    assert (
        records.normalize(make_df(spark, rows[:1], VIDEO_RECORDS), strict=True).count()
        == 1
    )
    with pytest.raises(PySparkException, match="record 2 is rejected: bad_date"):
        records.normalize(make_df(spark, rows, VIDEO_RECORDS), strict=True).count()


@pytest.fixture
def core(spark, tmp_path):
    table = Table(spark, str(tmp_path / "core"), CORE_VIDEOS)
    table.replace(make_df(spark, [video("a")], CORE_VIDEOS))
    return table


def test_upsert_overwrites_only_selected_columns(spark, core):
    source_df = make_df(
        spark, [video(n, title="New", view_count=None) for n in "ab"], STAGING_VIDEOS
    )
    for _ in range(2):
        upsert_core(source_df, core, NOW, overwrite=["view_count"])
        assert collect_sorted_rows(
            core.read(), "title", "view_count", "created_at", "loaded_at"
        ) == [
            ("A title", None, NOW - DAY, NOW),
            ("New", None, NOW, NOW),
        ]
    with pytest.raises(ValueError, match="cannot overwrite"):
        upsert_core(source_df, core, NOW, overwrite=["views"])


def test_audited_load_applies_defaults_rejects_violations_and_preserves_created_at(
    spark, tmp_path
):
    audited_core = AuditedCore(spark, str(tmp_path))
    rows = [video("a", view_count=None), video("b" * 51, title=None)]
    source_df = make_df(spark, rows, STAGING_VIDEOS).drop("like_count")
    audited_core.load(source_df, NOW)
    result_df = audited_core.load(source_df, NOW + DAY)
    columns = [
        "view_count",
        "like_count",
        "days_since_published",
        "created_at",
        "updated_at",
    ]
    assert collect_sorted_rows(result_df, *columns) == [(None, 0, 3, NOW, NOW + DAY)]
    assert collect_sorted_rows(audited_core.refused.read(), "violations") == [
        (["id_too_long", "title_null"],)
    ]


@pytest.fixture(scope="module")
def enriched(spark):
    rows = [
        video("august", title="Old TVs", published_at=NOW, view_count=5000),
        video("july", published_at=NOW - 10 * DAY),
        video("june", title="Old TVs", published_at=NOW - 40 * DAY),
        video("undated", published_at=None),
    ]
    return with_analytics(make_df(spark, rows, CORE_VIDEOS), NOW)


def test_monthly_layout_prunes_partitions_outside_date_range(spark, enriched, tmp_path):
    layout = MonthlyCore(spark, str(tmp_path))
    for _ in range(2):
        layout.write(enriched)
    assert collect_sorted_rows(
        layout.table.read(), *enriched.columns
    ) == collect_sorted_rows(enriched)
    for path in tmp_path.glob("*/*/*.parquet"):
        if path.parent.name != "publication_month=2024-07-01":
            path.write_text("spoiled, so that reading it would fail")
    july_df = layout.read_between(date(2024, 7, 23), date(2024, 7, 31))
    assert collect_sorted_rows(july_df, "video_id") == [("july",)]


@pytest.mark.parametrize(
    ("last_day", "categories", "shown"),
    [
        (date.max, [], ["august", "july", "june"]),
        (None, [], ["august", "july", "june", "undated"]),
        (date(2024, 7, 31), ["Challenge"], ["june"]),
    ],
)
def test_dashboard_filters_do_not_affect_health_panel(
    spark, enriched, tmp_path, last_day, categories, shown
):
    output = TableSet(spark, str(tmp_path))
    filtered_df = filter_by_publication_date(enriched, date.min, last_day)
    publish_dashboard(enriched, filtered_df, output, NOW, categories)
    tables = output.read()
    assert collect_sorted_rows(tables["performance_points"], "video_id") == [
        (name,) for name in shown
    ]
    assert collect_sorted_rows(tables["trending_videos"], "views_text") == [
        ("5,000",)
    ] * ("august" in shown)
    assert tables["health_status"].first().total_records == 4


def test_file_store_deletes_only_expired_files(spark, tmp_path):
    cutoff = NOW - 7 * DAY
    retained = [
        make_extract_file(1, "é", modified_at=cutoff),
        make_extract_file(2, "", modified_at=cutoff - DAY, file_name="old.JSON"),
        make_extract_file(3, [], modified_at=NOW),
    ]
    expired = [make_extract_file(4, "é", modified_at=cutoff - MICROSECOND)]
    expired += [make_extract_file(5, "abc", modified_at=cutoff - 3 * DAY)]
    store = FileStore(spark, str(tmp_path)).add(
        make_df(spark, retained + expired, EXTRACT_FILES)
    )
    assert [
        sum(day.freed_bytes for day in store.expire(NOW).collect()) for _ in "12"
    ] == [5, 0]
    assert collect_sorted_rows(store.table.read(), *EXTRACT_FILES.names) == [
        tuple(f.values()) for f in retained
    ]
    assert spark.read.parquet(str(tmp_path)).count() == len(retained)


def test_record_store_preserves_duplicates_and_can_expire_all_rows(spark, tmp_path):
    rows = [record(1, "a"), record(1, "a"), record(2, "b", extracted_at=NOW - 8 * DAY)]
    store = RecordStore(spark, str(tmp_path))
    for _ in range(2):
        store.add(make_df(spark, rows, VIDEO_RECORDS))
    store.expire(NOW)
    assert collect_sorted_rows(store.table.read(), "record_id") == [(1,), (1,)]
    assert collect_sorted_rows(store.expire(NOW, keep_days=0), "action") == [("drop",)]
    assert store.table.read().isEmpty()
