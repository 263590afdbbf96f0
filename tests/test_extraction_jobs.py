"""Tests for the output of the extraction and nightly jobs."""

from __future__ import annotations

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.building import (
    DAY,
    NOW,
    MICROSECOND,
    make_extract_file,
    make_df,
    item,
    collect_as_dict,
    make_playlist_page,
    record,
    write_inputs,
)
from viewledger import schemas
from viewledger.jobs.nightly import NightlySettings, run_nightly
from viewledger.jobs.retention import FileStore
from viewledger.plans import extracts, loading


def responses(spark, items_by_run):
    """Build API responses in which each run lists videos a and b, then returns the given items."""
    rows = []
    details = {"contentDetails": {"relatedPlaylists": {"uploads": "p"}}}
    for run_id, items in items_by_run.items():
        bodies = {
            ("search", "Café"): {"items": [{"id": {"channelId": "c"}}]},
            ("channels", "c"): {"items": [details]},
            ("playlistItems", "p"): make_playlist_page("ab"),
            ("videos", "a,b"): items and {"items": items},
        }
        for (endpoint, key), body in bodies.items():
            status = 200 if body else 429
            rows.append(
                (
                    len(rows),
                    run_id,
                    endpoint,
                    key,
                    1,
                    None,
                    NOW,
                    status,
                    json.dumps(body),
                )
            )
    return make_df(spark, rows, schemas.API_RESPONSES)


def runs(spark, *rows):
    return make_df(spark, rows, schemas.EXTRACT_RUNS)


def read_written_envelopes(df):
    """Read the input files of `df` without Spark and return (directory name, envelope) pairs."""
    paths = [Path(urlparse(uri).path) for uri in df.inputFiles()]
    return [
        (path.parent.name, json.loads(line))
        for path in paths
        for line in path.read_bytes().splitlines()
    ]


@pytest.mark.parametrize(
    ("query", "expired", "store"),
    [
        (extracts.extract_retention_job, "sum(expired_files)", "."),
        (extracts.raw_record_retention, "sum(expired_rows)", "."),
        (
            loading.daily_master_job,
            "sum(value) FILTER (WHERE item = 'expired')",
            "file_store",
        ),
    ],
)
def test_expired_data_is_deleted_and_not_restored_on_rerun(
    spark, tmp_path, query, expired, store
):
    times = list(enumerate([NOW - 9 * DAY, NOW - 7 * DAY - MICROSECOND, NOW - 7 * DAY]))
    data_dir = write_inputs(
        tmp_path / "data",
        extract_files=[make_extract_file(n, [], modified_at=time) for n, time in times],
        video_records=[record(n, "a", extracted_at=time) for n, time in times],
    )
    for expected_count in (2, 0):
        result_df = query(spark, data_dir, str(tmp_path / "output"))
        assert result_df.selectExpr(expired).first()[0] == expected_count
        assert spark.read.parquet(str(tmp_path / "output" / store)).count() == 1


def test_nightly_settings_report_all_validation_errors():
    with pytest.raises(ValueError, match="output must.*keep_days cannot"):
        NightlySettings(output="", now=NOW, keep_days=-1)


def test_nightly_cleanup_runs_after_stage_failure(spark, tmp_path):
    settings = NightlySettings(str(tmp_path / "output"), NOW)
    files = [
        make_extract_file(1, [], modified_at=NOW - 10 * DAY),
        make_extract_file(2, []),
    ]
    store = FileStore(spark, f"{tmp_path}/store").add(
        make_df(spark, files, schemas.EXTRACT_FILES)
    )
    invalid_df = spark.range(1)
    with pytest.raises(PySparkException):
        run_nightly(invalid_df, invalid_df, invalid_df, invalid_df, store, settings)
    assert collect_as_dict(store.table.read(), "file_id", "content") == {2: "[]"}
