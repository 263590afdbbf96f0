"""Retention of raw extracts in date-partitioned stores.

Fully expired partitions are dropped without a rewrite, and partitions with no expired rows are
left untouched. Expired data written by the current run is deleted. Expired data from earlier runs
is listed by the table's `superseded` method for the storage administrator to delete.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.aggregates import total
from viewledger.functions.times import timestamp
from viewledger.jobs.extract import ExtractOutput
from viewledger.schemas import BIGINT, DATE, EXTRACT_FILES, VIDEO_RECORDS, struct
from viewledger.sources.scratch import checkpointed
from viewledger.sources.tables import Table

log = logging.getLogger(__name__)

RETENTION_DAYS = 7


class FileStore:
    """Raw extract files, partitioned by arrival date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = struct(EXTRACT_FILES, size_bytes=BIGINT, modified_date=DATE)
        self.table = Table(spark, path, schema, partition_by="modified_date")

    def seed(self, files: DataFrame) -> FileStore:
        """Load `files` only if the store does not exist yet, so expired files are not restored."""
        return self if self.table.exists() else self.add(files)

    def add(self, files: DataFrame) -> FileStore:
        """Append the files whose `file_id` is not already in the store."""
        enriched_df = files.withColumns(
            {
                "size_bytes": F.octet_length("content").cast("bigint"),
                "modified_date": F.to_date("modified_at"),
            }
        )
        self.table.append_absent(enriched_df, "file_id")
        return self

    def expire(self, now: datetime, keep_days: int = RETENTION_DAYS) -> DataFrame:
        """Expire `.json` files strictly older than `keep_days`. Other files are retained.

        Returns the kept and expired file counts and the bytes removed from the store, per date.
        """
        is_json = F.col("file_name").endswith(".json")
        is_expired = is_json & _is_expired(F.col("modified_at"), now, keep_days)
        freed_bytes = total(F.when(is_expired, F.col("size_bytes"))).alias(
            "freed_bytes"
        )
        return _expire(self.table, is_expired, freed_bytes).withColumnsRenamed(
            {"kept": "kept_files", "expired": "expired_files"}
        )


class RecordStore:
    """Unmodified raw records, partitioned by extraction date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = struct(VIDEO_RECORDS, extraction_date=DATE)
        self.table = Table(spark, path, schema, partition_by="extraction_date")

    def seed(self, records: DataFrame) -> RecordStore:
        """Load `records` only if the store does not exist yet, so expired rows are not restored."""
        return self if self.table.exists() else self.add(records)

    def add(self, records: DataFrame) -> RecordStore:
        """Append the rows whose `record_id` is not already in the store, including duplicates."""
        dated_df = records.withColumn("extraction_date", F.to_date("extracted_at"))
        self.table.append_absent(dated_df, "record_id")
        return self

    def expire(self, now: datetime, keep_days: int = RETENTION_DAYS) -> DataFrame:
        """Expire rows strictly older than `keep_days`.

        Returns the kept and expired row counts per date, and the `action`: 'drop', 'trim' or 'keep'.
        """
        stats_df = _expire(
            self.table, _is_expired(F.col("extracted_at"), now, keep_days)
        )
        action = F.when(F.col("kept") == 0, "drop").when(F.col("expired") == 0, "keep")
        return stats_df.withColumn(
            "action", action.otherwise("trim")
        ).withColumnsRenamed({"kept": "kept_rows", "expired": "expired_rows"})


class EnvelopeStore:
    """Envelopes written to an output directory by extraction runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ExtractOutput(spark, path).envelopes

    def expire(self, now: datetime, keep_days: int = RETENTION_DAYS) -> DataFrame:
        """Expire envelopes strictly older than `keep_days` and return the counts per date."""
        started_at = F.col("extraction_date").cast("timestamp_ntz")
        return _expire(self.table, _is_expired(started_at, now, keep_days))


def _is_expired(ts: Column, now: datetime, keep_days: int) -> Column:
    if keep_days < 0:
        raise ValueError(f"the days to keep cannot be negative, got {keep_days}")
    return ts < timestamp(now - timedelta(days=keep_days))


def _expire(table: Table, condition: Column, *extra_aggs: Column) -> DataFrame:
    """Remove rows matching `condition` from `table`; return `kept` and `expired` counts per date."""
    partition_column = table.partition_by
    df = table.read()
    is_expired = F.coalesce(condition, F.lit(False))
    stats_df = checkpointed(
        df.groupBy(partition_column).agg(
            F.count_if(~is_expired).alias("kept"),
            F.count_if(is_expired).alias("expired"),
            *extra_aggs,
        )
    )
    affected_partitions = dict(
        stats_df.filter(F.col("expired") > 0).select(partition_column, "kept").collect()
    )
    if affected_partitions:
        partitions_to_rewrite = [
            date for date, kept_count in affected_partitions.items() if kept_count
        ]
        table.replace_partitions(
            affected_partitions,
            table.read_partitions(partitions_to_rewrite).filter(~is_expired),
        )
        table.reclaim(spare_versions=0)
    if superseded_dirs := table.superseded():
        message = (
            "%d folders of earlier runs await removal; see `viewledger superseded %s`"
        )
        log.warning(message, len(superseded_dirs), table.path)
    return stats_df
