"""Tests for versioned tables, landing directories, the scratch directory and databases."""

from __future__ import annotations

import os
from datetime import UTC, date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import NOW, make_df, collect_as_dict, collect_sorted_rows
from viewledger.schemas import CORE_VIDEOS, DATE, INT, TEXT, struct
from viewledger.sources import scratch
from viewledger.sources.extract_folder import read_extract_folder
from viewledger.sources.tables import Table, TableSet, read_table

NUMBERS_SCHEMA = struct(n=INT, day=DATE)
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 7, day) for day in (1, 2, 3))


def list_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


def test_table_starts_empty_and_create_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), NUMBERS_SCHEMA)
    assert not table.exists() and table.read().collect() == []
    table.create().append(make_df(spark, [(1,)], NUMBERS_SCHEMA))
    table.create().append(make_df(spark, [(2,)], NUMBERS_SCHEMA))
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path / "a table"), NUMBERS_SCHEMA), "n"
    ) == [(1,), (2,)]


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = Table(spark, str(tmp_path), NUMBERS_SCHEMA)
    table.replace(make_df(spark, [(1,)], NUMBERS_SCHEMA))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("n", F.col("n") + 1))
    assert (
        collect_sorted_rows(snapshot_df, "n"),
        collect_sorted_rows(table.read(), "n"),
    ) == ([(1,)], [(2,)])
    assert len(table.superseded()) == 1


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), struct(n=INT))
    table.replace(make_df(spark, [(1,)], NUMBERS_SCHEMA))
    fail_on_last_row = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("stopped")
    )
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8, numPartitions=8).select(
                fail_on_last_row.cast("int").alias("n")
            )
        )
    assert collect_sorted_rows(table.read()) == [(1,)]


def test_conflicting_concurrent_write_is_rejected(spark, tmp_path, monkeypatch):
    slow_writer, fast_writer = (
        Table(spark, str(tmp_path), NUMBERS_SCHEMA) for _ in range(2)
    )
    original_publish = slow_writer._publish

    def publish_after_concurrent_write(folders):
        fast_writer.append(make_df(spark, [(2,)], NUMBERS_SCHEMA))
        original_publish(folders)

    monkeypatch.setattr(slow_writer, "_publish", publish_after_concurrent_write)
    with pytest.raises(FileExistsError):
        slow_writer.append(make_df(spark, [(1,)], NUMBERS_SCHEMA))
    assert collect_sorted_rows(slow_writer.read(), "n") == [(2,)]


def test_external_files_are_read_in_place_and_never_modified(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "table"), NUMBERS_SCHEMA).create(
            adopt=str(tmp_path / "given")
        )
    make_df(spark, [(1,)], "n int").write.parquet(str(tmp_path / "given"))
    external_files = list_files(tmp_path / "given")
    table = Table(spark, str(tmp_path / "table"), NUMBERS_SCHEMA).create(
        adopt=str(tmp_path / "given")
    )
    table.append(make_df(spark, [(2, MONDAY)], NUMBERS_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, None), (2, MONDAY)]
    table.replace(table.read())
    assert list_files(tmp_path / "given") == external_files
    assert not any("given" in folder for folder in table.superseded())


def test_note_columns_are_returned_by_write_but_excluded_from_table(spark, tmp_path):
    table = Table(spark, str(tmp_path), NUMBERS_SCHEMA)
    df = make_df(spark, [(1, MONDAY, "new")], struct(NUMBERS_SCHEMA, action=TEXT))
    assert collect_sorted_rows(table.replace(df, notes=["action"])) == [
        (1, MONDAY, "new")
    ]
    assert collect_sorted_rows(table.read()) == [(1, MONDAY)]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_replace_partitions_preserves_others_and_deletes_no_files(
    spark, tmp_path, file_format
):
    table = Table(spark, str(tmp_path), NUMBERS_SCHEMA, "day", file_format)
    table.replace(
        make_df(
            spark,
            [(1, MONDAY), (2, TUESDAY), (3, WEDNESDAY), (4, None)],
            NUMBERS_SCHEMA,
        )
    )
    untouched_files = {
        path for path in table.read().inputFiles() if str(WEDNESDAY) in path
    }
    files_before = list_files(tmp_path)
    table.replace_partitions(
        [MONDAY, TUESDAY, None], make_df(spark, [(5, TUESDAY)], NUMBERS_SCHEMA)
    )
    assert collect_sorted_rows(table.read()) == [(3, WEDNESDAY), (5, TUESDAY)]
    assert untouched_files < set(table.read().inputFiles())
    assert files_before < list_files(tmp_path)
    assert len(table.superseded()) == 3


def test_reclaim_deletes_only_files_written_by_current_job(spark, tmp_path):
    Table(spark, str(tmp_path), NUMBERS_SCHEMA).replace(
        make_df(spark, [(0,)], NUMBERS_SCHEMA)
    )
    previous_run_files = list_files(tmp_path)
    table = Table(spark, str(tmp_path), NUMBERS_SCHEMA)
    versions = [
        table.replace(make_df(spark, [(n,)], NUMBERS_SCHEMA)) for n in (1, 2, 3)
    ]
    table.reclaim(spare_versions=1)
    assert previous_run_files < list_files(tmp_path)
    assert len(list(tmp_path.glob("load=*"))) == 3
    assert [collect_sorted_rows(version, "n") for version in versions[1:]] == [
        [(2,)],
        [(3,)],
    ]


def test_table_set_replace_is_atomic(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    one_row_df = spark.range(1)
    tables.replace({"a": one_row_df, "b": one_row_df})
    with pytest.raises(PySparkException):
        tables.replace(
            {
                "a": spark.range(5),
                "b": one_row_df.filter(F.isnull(F.raise_error("stopped"))),
            }
        )
    assert {name: df.count() for name, df in tables.read().items()} == {"a": 1, "b": 1}


def test_read_extract_folder_returns_one_row_per_file(crowded_spark, tmp_path):
    contents = {
        "a.json": "[\n {}\n]\n",
        "b + 100%.json": '["é🎬"]',
        "no thing+%.json": "",
    }
    (tmp_path / "day=1").mkdir()
    for name, content in contents.items():
        (tmp_path / "day=1" / name).write_text(content, encoding="utf-8")
        os.utime(tmp_path / "day=1" / name, (0, NOW.replace(tzinfo=UTC).timestamp()))
    (tmp_path / "day=1" / "_SUCCESS").touch()
    files_df = read_extract_folder(crowded_spark, str(tmp_path))
    assert collect_as_dict(files_df, "file_name", "content") == contents
    assert (
        list(collect_as_dict(files_df, "file_id", "modified_at").values()) == [NOW] * 3
    )


def session_stub(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        conf={scratch.CHECKPOINT_DIR_KEY: checkpoint_dir},
        sparkContext=context,
        chosen=recorded_dirs,
    )


def test_scratch_path_uses_checkpoint_dir_from_session_config():
    session = session_stub("yarn", "hdfs:///scratch")
    assert scratch.new_scratch_path(session, "job").startswith("hdfs:///scratch/job-")
    assert session.chosen == ["hdfs:///scratch"]
