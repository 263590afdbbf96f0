"""Queries that load, merge, reconcile and publish the staging and core tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.aggregates import total
from viewledger.jobs import core, load, staging
from viewledger.jobs.export import export_csv
from viewledger.jobs.layout import MonthlyCore
from viewledger.jobs.nightly import NightlySettings, run_nightly
from viewledger.jobs.retention import FileStore
from viewledger.operators import constraints, merge
from viewledger.operators.enrich import with_analytics
from viewledger.operators.months import MONTH_COLUMN
from viewledger.plans.defaults import AS_OF, get_or_create_warehouse
from viewledger.schemas import CORE_VIDEOS, STAGING_COLUMNS
from viewledger.sources.database import Database, embedded_database
from viewledger.sources.inputs import input_path, read_input
from viewledger.sources.scratch import new_scratch_path
from viewledger.sources.tables import Table
from viewledger.sources.warehouse import Warehouse
from viewledger.streaming.load import load_backlog


def staging_load_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new videos from the extract files into staging and return the table."""
    warehouse = get_or_create_warehouse(spark, data_dir, output)
    staging.load_files(read_input(spark, data_dir, "extract_files"), warehouse)
    return warehouse.staging.read().select(*STAGING_COLUMNS, "source_file_id")


def staging_insert_if_absent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new videos from the raw records into staging and return the table."""
    warehouse = get_or_create_warehouse(spark, data_dir, output)
    staging.load_records(read_input(spark, data_dir, "video_records"), warehouse)
    return warehouse.staging.read().select(*STAGING_COLUMNS, "source_record_id")


def staging_refresh_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each video's most recently extracted record into staging and return the table."""
    warehouse = get_or_create_warehouse(spark, data_dir, output)
    records_df = read_input(spark, data_dir, "video_records")
    return staging.load_records(records_df, warehouse, refresh=True).select(
        *STAGING_COLUMNS, "action"
    )


def warehouse_load_job(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Run the daily load of the extract files and return the core table."""
    warehouse = get_or_create_warehouse(spark, data_dir, output)
    load.load_warehouse(read_input(spark, data_dir, "extract_files"), warehouse, now)
    return warehouse.read_core()


def warehouse_refresh_job(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Run the daily load, upserting each video's latest extracted record, and return core."""
    warehouse = get_or_create_warehouse(spark, data_dir, output)
    load.load_warehouse(
        read_input(spark, data_dir, "extract_files"), warehouse, now, refresh=True
    )
    return warehouse.read_core()


def core_date_lookup_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = AS_OF,
    first_day: date = AS_OF.date() - timedelta(days=30),
    last_day: date = AS_OF.date(),
) -> DataFrame:
    """Load core and return videos in a publication date range, pruning monthly partitions."""
    warehouse = get_or_create_warehouse(spark, data_dir, output)
    warehouse.compact()
    load.load_warehouse(read_input(spark, data_dir, "extract_files"), warehouse, now)
    return warehouse.read_core(first_day, last_day)


def incremental_load_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = AS_OF,
    num_batches: int = 3,
) -> DataFrame:
    """Stream the extract files into the warehouse and return core, which matches the daily load."""
    warehouse = get_or_create_warehouse(spark, data_dir, output)
    load_backlog(
        read_input(spark, data_dir, "extract_files"), warehouse, now, num_batches
    )
    return warehouse.read_core()


def api_to_core_job(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Build a warehouse from only channel names and API responses, and return the core table."""
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    runs_df = read_input(spark, data_dir, "extract_runs")
    load.build_warehouse(
        runs_df, read_input(spark, data_dir, "api_responses"), warehouse, now
    )
    return warehouse.read_core()


def daily_master_job(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Run the nightly extraction, quality scan and cleanup, and return the run summary."""
    output_dir = output or new_scratch_path(spark, "nightly")
    settings = NightlySettings(output_dir, now)
    files_df = read_input(spark, data_dir, "extract_files")
    return run_nightly(
        read_input(spark, data_dir, "extract_runs"),
        read_input(spark, data_dir, "api_responses"),
        read_input(spark, data_dir, "core_videos"),
        read_input(spark, data_dir, "staging_videos"),
        FileStore(spark, f"{output_dir}/file_store").seed(files_df),
        settings,
    )


def core_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Upsert staging into core and return each core row with its merge action."""
    table = Table(spark, output or new_scratch_path(spark, "core"), CORE_VIDEOS)
    table.create(adopt=input_path(data_dir, "core_videos"))
    return core.upsert_core(read_input(spark, data_dir, "staging_videos"), table, now)


def audited_load_job(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Merge staging into the audited core table, enforcing constraints, and return the table."""
    audited_core = core.AuditedCore(
        spark, output or new_scratch_path(spark, "audited-core")
    )
    staging_df = read_input(spark, data_dir, "staging_videos")
    return audited_core.load(
        staging_df, now, initial=read_input(spark, data_dir, "core_videos")
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audited schema's constraint violations for each invalid staging and core row."""
    staging_violations_df, core_violations_df = (
        constraints.find_constraint_violations(
            read_input(spark, data_dir, f"{layer}_videos")
        ).select(F.lit(layer).alias("table_name"), "video_id", "violations")
        for layer in ("staging", "core")
    )
    return staging_violations_df.unionByName(core_violations_df)


def staging_core_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos that differ between staging and core."""
    return merge.reconcile(
        read_input(spark, data_dir, "staging_videos"),
        read_input(spark, data_dir, "core_videos"),
    )


def core_monthly_layout(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Write enriched core partitioned by publication month and return per-partition statistics."""
    monthly_core = MonthlyCore(spark, output or new_scratch_path(spark, "monthly-core"))
    written_df = monthly_core.write(
        with_analytics(read_input(spark, data_dir, "core_videos"), now)
    )
    return written_df.groupBy(MONTH_COLUMN).agg(
        F.count("*").alias("videos"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
        total("view_count").alias("total_views"),
        F.count_if("is_trending").alias("trending_videos"),
    )


def core_csv_export_job(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Export the enriched core table to CSV and read it back."""
    enriched_df = with_analytics(read_input(spark, data_dir, "core_videos"), now)
    return export_csv(enriched_df, output or new_scratch_path(spark, "core-csv"))


def core_database_roundtrip(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table: str = "core_videos",
) -> DataFrame:
    """Publish the core table to a database (embedded by default) and read it back."""
    database = database or embedded_database(spark, new_scratch_path(spark, "database"))
    database.publish(read_input(spark, data_dir, "core_videos"), table, key="video_id")
    return database.read(spark, table)
