"""Warehouse layers and tables, stored under a single root location."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger import schemas
from viewledger.operators.months import (
    MONTH_COLUMN,
    cluster_by_month,
    month_overlaps_range,
)
from viewledger.operators.reports import filter_by_publication_date
from viewledger.schemas import BIGINT, DATE, TEXT, TIMESTAMP, struct
from viewledger.sources.tables import Table

# Lineage columns: the extract file or record a staged video came from, and its timestamp.
SOURCE_METADATA = struct(
    source_time=TIMESTAMP, source_file_id=BIGINT, source_record_id=BIGINT
)
STAGED_VIDEOS = struct(schemas.STAGING_VIDEOS, SOURCE_METADATA)

# Core is partitioned by zone. Full loads write the monthly zone, which is subpartitioned by
# publication month so date range queries can prune partitions. Streams write separate zones with
# no subpartitions, because splitting micro-batches by month would create many small files.
ZONE_COLUMN = "zone"
MONTHLY = "monthly"
ZONED_VIDEOS = struct(schemas.ENRICHED_VIDEOS, zone=TEXT)


class Warehouse:
    """The staging, core and quarantine tables, plus the latest data quality report."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.staging = Table(spark, f"{location}/staging/videos", STAGED_VIDEOS)
        core_schema = struct(ZONED_VIDEOS, publication_month=DATE)
        self.core = Table(
            spark,
            f"{location}/core/videos",
            core_schema,
            ZONE_COLUMN,
            then_by=MONTH_COLUMN,
        )
        self.rejected_files = Table(
            spark,
            f"{location}/quarantine/files",
            struct(schemas.EXTRACT_FILES, reject_reason=TEXT),
        )
        self.rejected_records = Table(
            spark,
            f"{location}/quarantine/records",
            struct(schemas.VIDEO_RECORDS, reject_reason=TEXT),
        )
        self.quality_report = Table(
            spark, f"{location}/quality/report", schemas.QUALITY_REPORT
        )

    def create(self, staging: str | None = None, core: str | None = None) -> Warehouse:
        """Create staging and core if missing, either empty or from the given Parquet paths."""
        self.staging.create(adopt=staging)
        self.core.create(adopt=core)
        return self

    def read_core(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read current enriched videos, optionally within an inclusive publication date range."""
        return self.core_snapshot(start_date, end_date)[1]

    def core_snapshot(
        self, start_date: date | None, end_date: date | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the full core table and its date-filtered subset from the same table version."""
        core_df = pruned_df = self.core.read()
        if start_date and end_date:
            is_monthly_zone = F.col(ZONE_COLUMN).eqNullSafe(MONTHLY)
            pruned_df = core_df.filter(
                ~is_monthly_zone | month_overlaps_range(start_date, end_date)
            )
        filtered_df = filter_by_publication_date(pruned_df, start_date, end_date)
        return core_df.drop(ZONE_COLUMN, MONTH_COLUMN), filtered_df.drop(
            ZONE_COLUMN, MONTH_COLUMN
        )

    def write_core(self, videos: DataFrame) -> None:
        """Overwrite core with the enriched `videos`, partitioned by month."""
        clustered_df = cluster_by_month(videos, ["view_count", "video_id"])
        self.core.replace(clustered_df.withColumn(ZONE_COLUMN, F.lit(MONTHLY)))

    def compact(self) -> None:
        """Compact the small files left by frequent loads and partition all of core by month."""
        for table in (self.staging, self.rejected_files, self.rejected_records):
            if len(table.folders()) > 1:
                table.replace(table.read())
        if any(
            not name.endswith(f"/{ZONE_COLUMN}={MONTHLY}")
            for name in self.core.partition_folders()
        ):
            self.write_core(self.read_core())

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temporary view for `spark.sql`."""
        views = {
            "staging_videos": self.staging.read(),
            "core_videos": self.read_core(),
            "rejected_files": self.rejected_files.read(),
            "rejected_records": self.rejected_records.read(),
            "quality_report": self.quality_report.read(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
