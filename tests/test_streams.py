"""Tests that streams match batch results regardless of batching, ordering, restarts or replays."""

from __future__ import annotations

import json
import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.building import (
    NOW,
    envelope,
    make_extract_file,
    make_df,
    collect_as_dict,
    raw,
    record,
    collect_sorted_rows,
    video,
    write_inputs,
)
from tests.comparison import assert_matches_sql
from viewledger.plans import loading, streams, streams_sql
from viewledger.schemas import INT, TEXT, struct
from viewledger.sources.extract_folder import stream_extract_folder
from viewledger.sources.inputs import input_path, read_input, stream_input
from viewledger.sources.warehouse import Warehouse
from viewledger.streaming import load, records
from viewledger.streaming.load import start_loading
from viewledger.streaming.sinks import KeyedTable


def inject_publish_failure(patch, table, published):
    """Make the next write to `table` raise: after the commit if `published`, otherwise before."""
    original_publish = table._publish

    def failing_publish(folders):
        if published:
            original_publish(folders)
        raise InterruptedError

    patch.setattr(table, "_publish", failing_publish)


CASES = {
    "latest counts": (
        records.LatestCounts,
        streams_sql.STREAM_LATEST_COUNTS,
        lambda job: (job.videos.table, True),
    ),
    "categories, stopped between its tables": (
        records.CategoryDashboard,
        streams_sql.STREAM_CATEGORY_DASHBOARD,
        lambda job: (job.videos.table, False),
    ),
    "categories, stopped after its tables": (
        records.CategoryDashboard,
        streams_sql.STREAM_CATEGORY_DASHBOARD,
        lambda job: (job.videos.table, True),
    ),
    "monitor": (
        records.IngestMonitor,
        streams_sql.STREAM_INGEST_MONITOR,
        lambda job: (job.hours.table, True),
    ),
    "alerts": (
        records.TrendingAlerts,
        streams_sql.STREAM_TRENDING_ALERTS,
        lambda job: (job.alerts.table, True),
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_record_streams_recover_from_failure(
    crowded_spark, awkward_dir, tmp_path, monkeypatch, case
):
    job_class, reference_sql, get_failure_point = CASES[case]
    source_records = pq.read_table(input_path(awkward_dir, "video_records"))
    landing_dir = tmp_path / "video_records.parquet"
    landing_dir.mkdir()
    job = job_class(crowded_spark, str(tmp_path / "live"))

    def run_stream(staging_df):
        baseline_args = (staging_df, NOW) if job_class is records.TrendingAlerts else ()
        stream_df = stream_input(
            crowded_spark, str(tmp_path), "video_records", batch_bytes=1
        )
        job.start(stream_df, *baseline_args).awaitTermination()

    staging_df = read_input(crowded_spark, awkward_dir, "staging_videos")
    pq.write_table(source_records[:200], landing_dir / "1.parquet")
    run_stream(staging_df)
    assert not job.read().isEmpty()

    pq.write_table(source_records[200:400], landing_dir / "2.parquet")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_publish_failure(patch, *get_failure_point(job))
        run_stream(staging_df)

    # Alerts keep their initial threshold after a restart, even if staging has changed.
    pq.write_table(source_records[400:], landing_dir / "3.parquet")
    run_stream(staging_df.limit(0))
    assert_matches_sql(job.read(), awkward_dir, reference_sql)


def test_stream_input_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_input(spark, str(tmp_path), "video_records")


def test_keyed_table_compacts_only_latest_loads_and_replay_is_idempotent(
    spark, tmp_path
):
    schema = struct(key=TEXT, n=INT)
    table = KeyedTable(spark, str(tmp_path), schema, "key", fan_in=3)
    folder_history = []
    for batch_id, keys in [
        (0, "ab"),
        (1, "bc"),
        (2, "c"),
        (2, "c"),
        (3, "d"),
        (4, "a"),
        (5, "d"),
    ]:
        table.upsert(
            make_df(spark, [(key, batch_id) for key in keys], schema), batch_id
        )
        folder_history.append(table.table.folders())
    assert collect_sorted_rows(table.read()) == [("a", 4), ("b", 1), ("c", 2), ("d", 5)]
    assert list(map(len, folder_history)) == [1, 2, 1, 1, 2, 3, 2]
    assert folder_history[-1][:1] == folder_history[3]


@pytest.mark.parametrize("unknown", [0, 2000])
def test_lookup_uses_pushdown_for_few_keys_and_join_for_many(
    spark, tmp_path, capsys, unknown
):
    schema = struct(key=TEXT, n=INT)
    table = KeyedTable(spark, str(tmp_path), schema, "key")
    table.upsert(make_df(spark, [("a", 1), ("b", 2), ("c", 3)], schema), 0)
    matched_df = table.look_up(
        make_df(spark, zip(["a", "c", *map(str, range(unknown))]), "key string")
    )
    assert collect_sorted_rows(matched_df) == [("a", 1), ("c", 3)]
    matched_df.explain()
    assert ("PushedFilters: [In(key" in capsys.readouterr().out) == (not unknown)


def test_category_stream_handles_bigint_overflow_in_total_views(spark, tmp_path):
    rows = [record(n, video_id, views=str(2**62)) for n, video_id in enumerate("ab")]
    dashboard_df = streams.stream_category_dashboard(
        spark, write_inputs(tmp_path, video_records=rows)
    )
    assert collect_sorted_rows(dashboard_df) == [("Entertainment", 2, None, 0.0)]


def test_restarted_incremental_load_skips_processed_files(spark, tmp_path, monkeypatch):
    original_load_files = load.load_files
    batch_file_ids = []

    def record_and_fail_second_batch(batch_df, warehouse):
        batch_file_ids.append(collect_sorted_rows(batch_df, "file_id"))
        if len(batch_file_ids) == 2:
            raise InterruptedError
        return original_load_files(batch_df, warehouse)

    monkeypatch.setattr(load, "load_files", record_and_fail_second_batch)
    files = [
        make_extract_file(n, [raw("a", views=str(n)), raw(f"v{n}")]) for n in (1, 2, 3)
    ]
    data_dir = write_inputs(tmp_path / "data", extract_files=files)
    output_dir = str(tmp_path / "w")
    with pytest.raises(StreamingQueryException):
        loading.incremental_load_stream(spark, data_dir, output_dir)
    for _ in range(2):
        core_df = loading.incremental_load_stream(spark, data_dir, output_dir)
    assert batch_file_ids == [[(1,)], [(2,)], [(2,)], [(3,)]]
    assert collect_as_dict(core_df, "video_id", "view_count") == {
        "a": 1,
        "v1": 1000,
        "v2": 1000,
        "v3": 1000,
    }


def test_incremental_load_refreshes_core_without_new_files(spark, tmp_path):
    data_dir = write_inputs(tmp_path, staging_videos=[video("a")])
    assert collect_sorted_rows(
        loading.incremental_load_stream(spark, data_dir), "video_id"
    ) == [("a",)]


def test_file_stream_updates_core_after_failure_and_restart(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing_dir.mkdir()

    def run_stream():
        files_df = stream_extract_folder(spark, str(landing_dir))
        start_loading(
            files_df, warehouse, str(tmp_path / "progress"), NOW
        ).awaitTermination()

    (landing_dir / "1.json").write_text(
        json.dumps(envelope(raw("a", views="10")), indent=4)
    )
    run_stream()
    assert collect_as_dict(warehouse.read_core(), "video_id", "is_trending") == {
        "a": True
    }

    (landing_dir / "2.json").write_text(
        json.dumps([raw("a", views="999"), raw("b", views="20")])
    )
    os.utime(landing_dir / "2.json", (0, NOW.timestamp()))
    (landing_dir / "3.json").write_text("[{")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_publish_failure(patch, warehouse.core, published=False)
        run_stream()
    assert (warehouse.staging.read().count(), warehouse.read_core().count()) == (2, 1)

    run_stream()
    core_df = warehouse.read_core()
    assert collect_sorted_rows(core_df, "video_id", "view_count", "is_trending") == [
        ("a", 10, False),
        ("b", 20, True),
    ]
    assert collect_sorted_rows(warehouse.rejected_files.read(), "file_name") == [
        ("3.json",)
    ]
    for _ in range(2):
        assert collect_sorted_rows(
            warehouse.read_core(date(2024, 7, 30), date(2024, 7, 30))
        ) == collect_sorted_rows(core_df)
        warehouse.compact()
