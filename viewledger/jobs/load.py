"""End-to-end warehouse load: staging, core and the quality report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from viewledger.jobs.core import rebuild_core
from viewledger.jobs.extract import ExtractOutput, extract
from viewledger.jobs.quality import scan
from viewledger.jobs.staging import load_files
from viewledger.operators.playlists import MAX_VIDEOS
from viewledger.sources.warehouse import Warehouse


def load_warehouse(
    files_df: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    refresh: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run the daily load of extract files and return the quality report.

    Failed quality checks never roll back the load. With `refresh`, newer records update staged
    videos. With `strict`, a ratio that overflows its column type fails the load.
    """
    warehouse.create()
    load_files(files_df, warehouse, refresh)
    rebuild_core(warehouse, now, strict)
    return scan(
        warehouse.read_core(), warehouse.staging.read(), warehouse.quality_report, now
    )


def build_warehouse(
    runs_df: DataFrame,
    responses_df: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    max_videos: int = MAX_VIDEOS,
) -> DataFrame:
    """Extract `runs_df` to JSON in the warehouse, load it and return the quality report."""
    output = ExtractOutput(warehouse.spark, f"{warehouse.location}/extracts")
    extract(runs_df, responses_df, output, max_videos)
    return load_warehouse(output.as_extract_files(runs_df), warehouse, now)
