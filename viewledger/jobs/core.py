"""Jobs that update the enriched, plain or audited core table from staging."""

from __future__ import annotations

import json
from collections.abc import Collection
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from viewledger import schemas
from viewledger.functions.times import month_start, timestamp
from viewledger.operators import constraints
from viewledger.operators.enrich import with_audit_measures, with_row_analytics
from viewledger.operators.merge import keys_only_in, require_unique, upsert
from viewledger.operators.months import MONTH_COLUMN
from viewledger.operators.skew import broadcast_if_small
from viewledger.operators.trending import (
    meets_threshold,
    is_between_thresholds,
    view_threshold,
)
from viewledger.session import run_concurrently
from viewledger.sources.filesystem import HadoopDirectory
from viewledger.sources.tables import Table
from viewledger.sources.warehouse import ZONE_COLUMN, ZONED_VIDEOS, Warehouse

DATA_COLUMNS = schemas.STAGING_COLUMNS[1:]

# Zone partitions of a core table maintained by streaming. Borderline videos have views within this
# fraction of the trending threshold. Videos missing from staging go to the null partition.
SETTLED = "settled"
BORDERLINE = "borderline"
BORDERLINE_MARGIN = 0.2


def rebuild_core(warehouse: Warehouse, now: datetime, strict: bool = False) -> None:
    """Enrich all of staging and upsert it into core, retaining videos missing from staging."""
    threshold = view_threshold(warehouse.staging.read(), now)
    warehouse.write_core(_upsert_all_staging(warehouse, threshold, now, strict))


def extend_core(warehouse: Warehouse, added_df: DataFrame, now: datetime) -> None:
    """Incrementally update core after a single write has appended `added_df` to staging.

    Recomputes the trending threshold from the views of recent videos, then finds the videos between
    the old and new thresholds, whose flags change. A small change affects only the borderline
    partition; other partitions are rewritten only if they contain stale rows. Unlike
    `rebuild_core`, this preserves `loaded_at` for previously loaded videos.

    Falls back to a full rebuild if another writer changed either table or a batch was interrupted.
    """
    table = warehouse.core
    metadata_store = _CoreVersionMetadata(warehouse)
    metadata = metadata_store.read()
    if not metadata or metadata["staging_version"] != warehouse.staging.version() - 1:
        threshold = view_threshold(warehouse.staging.read(), now)
        table.replace(
            _sort_within_partitions(_upsert_all_staging(warehouse, threshold, now))
        )
        metadata_store.record(threshold)
        return

    core_df = table.read()
    loaded_df = core_df.filter(F.isnotnull(ZONE_COLUMN))
    unstaged_df = core_df.filter(F.isnull(ZONE_COLUMN)).drop(MONTH_COLUMN)
    staged_df = loaded_df.unionByName(added_df, allowMissingColumns=True)
    threshold, new_keys_df = run_concurrently(
        warehouse.spark,
        partial(view_threshold, staged_df, now),
        partial(broadcast_if_small, added_df.select("video_id")),
    )
    old_threshold = metadata["threshold"] and Decimal(metadata["threshold"])
    stale_flag_zones_df = loaded_df.filter(
        is_between_thresholds(old_threshold, threshold)
    ).select(ZONE_COLUMN)
    overwritten_zones_df = unstaged_df.join(
        new_keys_df, "video_id", "left_semi"
    ).select(ZONE_COLUMN)
    stale_partitions = table.partitions_of(
        stale_flag_zones_df.union(overwritten_zones_df)
    )

    rewrite_df = loaded_df.filter(
        F.col(ZONE_COLUMN).isin([zone for zone in stale_partitions if zone])
    )
    output_df = _flag_trending(_enrich_staging(added_df, now), threshold).unionByName(
        _flag_trending(rewrite_df, threshold)
    )
    if None in stale_partitions:
        output_df = output_df.unionByName(
            unstaged_df.join(new_keys_df, "video_id", "left_anti")
        )
    table.replace_partitions(stale_partitions, _sort_within_partitions(output_df))
    metadata_store.record(threshold)


def upsert_core(
    source_df: DataFrame,
    core_table: Table,
    now: datetime,
    overwrite: Collection[str] = DATA_COLUMNS,
) -> DataFrame:
    """Upsert staging rows into a `CORE_VIDEOS` table and return it with each row's `action`.

    Matched rows have their `overwrite` columns updated and `loaded_at` set to `now`; `created_at`
    is set only on insert. A source with null or duplicate IDs is rejected before any write.
    """
    require_unique(source_df, "video_id")
    timestamped_df = source_df.withColumns(
        dict.fromkeys(["created_at", "loaded_at"], timestamp(now))
    )
    merged_df = upsert(
        core_table.read(), timestamped_df, "video_id", [*overwrite, "loaded_at"]
    )
    return core_table.replace(merged_df, notes=["action"])


class AuditedCore:
    """Core table with column constraints and creation and update timestamps.

    `videos` is the main table; `refused` holds the rows rejected by the latest load.
    """

    def __init__(self, spark: SparkSession, location: str):
        rejected_schema = schemas.struct(
            schemas.STAGING_VIDEOS, violations=ArrayType(schemas.TEXT)
        )
        self.videos = Table(spark, f"{location}/videos", schemas.AUDITED_VIDEOS)
        self.refused = Table(spark, f"{location}/refused", rejected_schema)

    def load(
        self, source_df: DataFrame, now: datetime, initial: DataFrame | None = None
    ) -> DataFrame:
        """Upsert the rows of `source_df` that satisfy the constraints and return the table.

        If the table does not exist, it is seeded with the plain core rows in `initial`, if given.
        These rows are not validated, and their `loaded_at` becomes `updated_at`.
        """
        require_unique(source_df, "video_id")
        source_df = constraints.with_default_counts(source_df)
        existing_df = self.videos.read()
        if initial is not None and not self.videos.exists():
            existing_df = initial.withColumnRenamed("loaded_at", "updated_at")

        audit_columns = dict.fromkeys(["created_at", "updated_at"], timestamp(now))
        merged_df = upsert(
            existing_df.select(*schemas.STAGING_COLUMNS, *audit_columns),
            constraints.conforming(source_df).withColumns(audit_columns),
            "video_id",
            [*DATA_COLUMNS, "updated_at"],
        )
        _, audited_df = run_concurrently(
            source_df.sparkSession,
            partial(
                self.refused.replace, constraints.find_constraint_violations(source_df)
            ),
            partial(self.videos.replace, with_audit_measures(merged_df, now)),
        )
        return audited_df


class _CoreVersionMetadata:
    """Sidecar file recording the staging version and threshold a core version was built from."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._folder = HadoopDirectory(
            warehouse.spark, f"{warehouse.location}/core/basis"
        )

    def read(self) -> dict | None:
        """Return the current core version's metadata, or None if streaming did not write it."""
        file_name = self._name()
        return (
            json.loads(self._folder.read_text(file_name))
            if self._folder.exists(file_name)
            else None
        )

    def record(self, threshold: Decimal | None) -> None:
        """Record the current staging version and `threshold` for the current core version."""
        metadata = {
            "staging_version": self._warehouse.staging.version(),
            "threshold": threshold,
        }
        self._folder.create_file(
            self._name(), json.dumps(metadata, default=str).encode()
        )

    def _name(self) -> str:
        return f"{self._warehouse.core.version():08d}.json"


def _upsert_all_staging(
    warehouse: Warehouse, threshold: Decimal | None, now: datetime, strict: bool = False
) -> DataFrame:
    """Return all staging rows, enriched, plus the core rows missing from staging."""
    staging_df = warehouse.staging.read()
    core_df = warehouse.read_core()
    unstaged_df = (
        core_df.join(
            keys_only_in(core_df, staging_df, "video_id"), "video_id", "left_semi"
        )
        .withColumn(ZONE_COLUMN, F.lit(None))
        .fillna({"is_trending": False})
    )
    return _flag_trending(
        _enrich_staging(staging_df, now, strict), threshold
    ).unionByName(unstaged_df)


def _sort_within_partitions(videos_df: DataFrame) -> DataFrame:
    """Sort rows for the zone partitions, without a shuffle, for data skipping on date and views."""
    sort_columns = [
        ZONE_COLUMN,
        MONTH_COLUMN,
        month_start(F.col("published_at")),
        "view_count",
    ]
    return videos_df.withColumn(
        MONTH_COLUMN, F.lit(None).cast("date")
    ).sortWithinPartitions(*sort_columns)


def _enrich_staging(
    staging_df: DataFrame, now: datetime, strict: bool = False
) -> DataFrame:
    return with_row_analytics(staging_df, strict).withColumn(
        "loaded_at", timestamp(now)
    )


def _flag_trending(videos_df: DataFrame, threshold: Decimal | None) -> DataFrame:
    """Return core rows with `is_trending` and the zone column derived from `threshold`."""
    threshold_value = float(threshold or 0)
    is_borderline = (
        F.abs(F.col("view_count") - threshold_value)
        <= abs(threshold_value) * BORDERLINE_MARGIN
    )
    zone = F.when(is_borderline, BORDERLINE).otherwise(SETTLED)
    flagged_df = videos_df.withColumns(
        {"is_trending": meets_threshold(threshold), ZONE_COLUMN: zone}
    )
    return flagged_df.select(*ZONED_VIDEOS.names)
