"""Test CLI commands using the shared test SparkSession."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest

from tests.building import envelope
from viewledger import cli
from viewledger.sources.inputs import input_path
from viewledger.sources.warehouse import Warehouse

NOW_ARGS = ("--now", "2024-08-02T14:00:00+02:00")


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def write_extract_file(directory: Path, filename: str, *videos: dict) -> None:
    directory.mkdir(exist_ok=True)
    (directory / filename).write_text(json.dumps(envelope(*videos), indent=4))


def test_loads_and_expires_records(spark, run, sample_dir, tmp_path, capsys):
    records_args = ("--records", input_path(sample_dir, "video_records"))
    warehouse_dir = tmp_path / "warehouse"
    store_dir = tmp_path / "store"
    assert (
        run(
            "load-records",
            *records_args,
            "--warehouse",
            warehouse_dir,
            "--refresh",
            *NOW_ARGS,
        )
        == 0
    )
    assert not Warehouse(spark, str(warehouse_dir)).read_core().isEmpty()

    assert run("archive-records", *records_args, "--store", store_dir) == 0
    assert run("expire", "records", "--store", store_dir, *NOW_ARGS) == 0
    capsys.readouterr()
    assert run("superseded", store_dir) == 0
    assert capsys.readouterr().out.split()[-1].endswith("extraction_date=2024-07-26")


def test_nightly_returns_checks_failed_exit_code(run, empty_dir, tmp_path):
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    runs_args = ("--runs", input_path(empty_dir, "extract_runs"))
    responses_args = ("--responses", input_path(empty_dir, "api_responses"))
    output_args = ("--output", tmp_path / "output", "--store", tmp_path / "store")
    assert run("init", *warehouse_args) == 0
    assert (
        run("nightly", *runs_args, *responses_args, *warehouse_args, *output_args)
        == cli.EXIT_CHECKS_FAILED
    )


def test_runs_named_query(run, sample_dir, capsys):
    assert run("query", "category_performance", "--data", sample_dir) == 0
    assert "Philanthropy" in capsys.readouterr().out


def test_fails_fast_on_missing_api_key_or_warehouse(run, tmp_path, monkeypatch):
    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit):
        run(
            "fetch",
            "--runs",
            "r",
            "--responses",
            "r",
            "--base-url",
            "https://videos.example",
        )
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        run("scan", "--warehouse", tmp_path)
