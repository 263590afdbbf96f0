"""Jobs that load the staging table from extract files or individual records.

By default the first write of a video wins, so its counts are never updated. In refresh mode the
most recently extracted record wins instead. Invalid input is written to the warehouse's quarantine
tables with the rejection reason. Loads are idempotent.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.extracts import sift_files
from viewledger.operators.merge import absent_from_large, upsert_into_large
from viewledger.operators.records import deduplicate_and_split_rejects
from viewledger.schemas import STAGING_COLUMNS
from viewledger.session import run_concurrently
from viewledger.sources.tables import Table
from viewledger.sources.warehouse import SOURCE_METADATA, Warehouse

log = logging.getLogger(__name__)


def load_files(
    files: DataFrame, warehouse: Warehouse, refresh: bool = False
) -> DataFrame:
    """Load videos from extract files, accepting or rejecting each file as a whole.

    Records are ordered by file arrival time, then by file ID and position in the file. With
    `refresh`, extraction time replaces arrival time so that a late-arriving file cannot restore
    stale counts. Returns the written rows: the new videos or, with `refresh`, all of staging.
    """
    warehouse.staging.create()
    deduplicated_df, rejected_df = sift_files(files, latest=refresh)
    incoming_df = _to_staging_rows(
        deduplicated_df, source_time="extracted_at", source_file_id="file_id"
    )
    _, written_df = run_concurrently(
        warehouse.spark,
        partial(_quarantine, rejected_df, warehouse.rejected_files, "file_id"),
        partial(_upsert_staging if refresh else _add, incoming_df, warehouse),
    )
    return written_df


def load_records(
    records_df: DataFrame, warehouse: Warehouse, refresh: bool = False
) -> DataFrame:
    """Load videos from raw records. Rejected records are quarantined without blocking others.

    Returns the written rows: the new videos or, with `refresh`, all of staging with each row's
    `action`, which is 'inserted', 'updated', 'unchanged' or 'kept'.
    """
    deduplicated_df, rejected_df = deduplicate_and_split_rejects(
        records_df, latest=refresh
    )
    incoming_df = _to_staging_rows(
        deduplicated_df, source_time="extracted_at", source_record_id="record_id"
    )
    _, written_df = run_concurrently(
        warehouse.spark,
        partial(_quarantine, rejected_df, warehouse.rejected_records, "record_id"),
        partial(_upsert_staging if refresh else _add, incoming_df, warehouse),
    )
    return written_df


def _to_staging_rows(videos_df: DataFrame, **column_mapping: str) -> DataFrame:
    """Build staging rows, filling `SOURCE_METADATA` columns from `column_mapping` or with null."""
    metadata_columns = [
        (F.col(column_mapping[name]) if name in column_mapping else F.lit(None)).cast(
            SOURCE_METADATA[name].dataType
        )
        for name in SOURCE_METADATA.names
    ]
    return videos_df.select(*STAGING_COLUMNS, *metadata_columns).toDF(
        *STAGING_COLUMNS, *SOURCE_METADATA.names
    )


def _add(incoming_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    return warehouse.staging.append(
        absent_from_large(incoming_df, warehouse.staging.read(), "video_id")
    )


def _upsert_staging(incoming_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert into staging, keeping rows from newer sources so late data cannot revert an update."""
    merged_df = upsert_into_large(
        warehouse.staging.read(),
        incoming_df,
        "video_id",
        overwrite=incoming_df.columns[1:],
        compare=STAGING_COLUMNS[1:],
        version=SOURCE_METADATA.names,
    )
    return warehouse.staging.replace(merged_df, notes=["action"])


def _quarantine(rejected: DataFrame, quarantine_table: Table, key: str) -> None:
    if count := quarantine_table.append_absent(rejected, key).count():
        log.warning("%d new entries in the quarantine %s", count, quarantine_table.path)
