"""Shared defaults for the named queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from viewledger.sources.inputs import input_path
from viewledger.sources.scratch import new_scratch_path
from viewledger.sources.warehouse import Warehouse

# Default value for `now`, fixed so that query results are reproducible.
AS_OF = datetime(2024, 8, 2, 12)


def get_or_create_warehouse(
    spark: SparkSession, data_dir: str, output: str | None
) -> Warehouse:
    """Return the warehouse at `output`, seeding staging and core from `data_dir` if it is new."""
    return Warehouse(spark, output or new_scratch_path(spark, "warehouse")).create(
        staging=input_path(data_dir, "staging_videos"),
        core=input_path(data_dir, "core_videos"),
    )
