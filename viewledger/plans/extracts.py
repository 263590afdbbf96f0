"""Queries over raw extracts: landed JSON files and individually ingested records."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.jobs.extract import export_records
from viewledger.jobs.retention import RETENTION_DAYS, FileStore, RecordStore
from viewledger.operators import channel_links, extracts, history, records
from viewledger.plans.defaults import AS_OF
from viewledger.sources.extract_folder import read_extract_folder
from viewledger.sources.inputs import read_input
from viewledger.sources.scratch import checkpointed, new_scratch_path
from viewledger.sources.tables import Table

log = logging.getLogger(__name__)


def read_extract_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read all extract records with string fields, and report unreadable files to `output`.

    Files are read from `folder` if given, otherwise from the `extract_files` table in `data_dir`.
    """
    if folder:
        files = read_extract_folder(spark, folder)
    else:
        files = read_input(spark, data_dir, "extract_files")
    parsed = checkpointed(extracts.parse_files(files).drop("content", "total_videos"))
    unreadable = extracts.unreadable_files(parsed)
    report = Table(
        spark, output or new_scratch_path(spark, "unreadable-files"), unreadable.schema
    )
    if count := report.replace(unreadable).count():
        log.warning(
            "%d extract files are unreadable; they are listed in %s", count, report.path
        )
    return extracts.raw_records(parsed)


def validate_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract file's layout, declared count, invalid records and duplicate IDs."""
    return extracts.validate_files(read_input(spark, data_dir, "extract_files"))


def write_extract_envelopes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one JSON envelope per extract and return each envelope's video IDs and titles."""
    raw_records = read_input(spark, data_dir, "video_records")
    envelopes = export_records(
        raw_records, output or new_scratch_path(spark, "envelopes")
    )
    ids = F.transform(
        "videos", lambda video: records.coalesce_aliases("video_id", video.getField)
    )
    return envelopes.select(
        "extract_id",
        "channel_handle",
        "extraction_date",
        "total_videos",
        ids.alias("video_ids"),
        F.col("videos.title").alias("titles"),
    )


def normalize_records(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast raw records to staging types, add any rejection reason and deduplicate redeliveries."""
    raw_records = read_input(spark, data_dir, "video_records")
    return records.drop_redelivered_records(
        records.normalize(raw_records, strict=strict)
    )


def extract_retention_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = AS_OF,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Expire old extract files and return counts by date. A new store is seeded with all files."""
    store = FileStore(spark, output or new_scratch_path(spark, "file-store"))
    return store.seed(read_input(spark, data_dir, "extract_files")).expire(
        now, keep_days
    )


def raw_record_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = AS_OF,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Expire old raw records and return counts by date. A new store is seeded with all records."""
    store = RecordStore(spark, output or new_scratch_path(spark, "record-store"))
    return store.seed(read_input(spark, data_dir, "video_records")).expire(
        now, keep_days
    )


def video_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each video's version history with validity intervals (SCD Type 2)."""
    versions = history.version_history(read_input(spark, data_dir, "video_records"))
    return Table(
        spark, output or new_scratch_path(spark, "history"), versions.schema
    ).replace(versions)


def daily_view_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's daily gains in views, likes and comments."""
    return history.daily_gains(read_input(spark, data_dir, "video_records"))


def linked_channel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channel handles that are linked by shared videos."""
    return channel_links.link_channels(read_input(spark, data_dir, "video_records"))
