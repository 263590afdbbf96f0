"""Nightly job: extraction, data quality checks and cleanup of expired extract files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.aggregates import total
from viewledger.jobs.extract import OUTCOMES, ExtractOutput, extract
from viewledger.jobs.quality import scan
from viewledger.jobs.retention import RETENTION_DAYS, FileStore
from viewledger.operators.checks import FAIL, OVERALL, PASS, WARN
from viewledger.operators.playlists import MAX_VIDEOS
from viewledger.schemas import QUALITY_REPORT
from viewledger.sources.scratch import get_checkpoint_dir
from viewledger.sources.tables import Table


@dataclass(frozen=True)
class NightlySettings:
    """Nightly job settings. Validated on creation, with all errors reported together."""

    output: str
    now: datetime
    keep_days: int = RETENTION_DAYS
    cap: int = MAX_VIDEOS

    def __post_init__(self) -> None:
        validations = {
            "output must name a folder": bool(self.output),
            "now must be a time without zone": isinstance(self.now, datetime)
            and self.now.tzinfo is None,
            "cap must be at least 1": self.cap >= 1,
            "keep_days cannot be negative": self.keep_days >= 0,
        }
        if errors := [
            message for message, is_valid in validations.items() if not is_valid
        ]:
            raise ValueError("; ".join(errors))

    def quality_report(self, spark: SparkSession) -> Table:
        """Return the table that stores the quality check results."""
        return Table(spark, f"{self.output}/quality_report", QUALITY_REPORT)


def run_nightly(
    runs_df: DataFrame,
    responses_df: DataFrame,
    core_df: DataFrame,
    staging_df: DataFrame,
    file_store: FileStore,
    settings: NightlySettings,
) -> DataFrame:
    """Run the three stages in order and return a summary with `stage`, `item` and `value`.

    Nothing is loaded into the warehouse. Cleanup runs even if an earlier stage raises.
    """
    spark = runs_df.sparkSession
    # Fail fast if running on a cluster with no shared checkpoint directory configured.
    get_checkpoint_dir(spark)
    try:
        outcomes_df = extract(
            runs_df, responses_df, ExtractOutput(spark, settings.output), settings.cap
        )
        report_df = scan(
            core_df, staging_df, settings.quality_report(spark), settings.now
        )
    finally:
        retention_stats_df = file_store.expire(settings.now, settings.keep_days)

    checks_df = report_df.filter(F.col("check_name") != OVERALL)
    extract_metrics = {**_outcome_counts(OUTCOMES), "videos": total("total_videos")}
    cleanup_metrics = {"kept": total("kept_files"), "expired": total("expired_files")}
    return (
        _summarize_stage("extract", outcomes_df, extract_metrics)
        .unionByName(
            _summarize_stage("quality", checks_df, _outcome_counts([PASS, WARN, FAIL]))
        )
        .unionByName(_summarize_stage("cleanup", retention_stats_df, cleanup_metrics))
    )


def _outcome_counts(outcomes: Sequence[str]) -> dict[str, Column]:
    return {outcome: F.count_if(F.col("outcome") == outcome) for outcome in outcomes}


def _summarize_stage(
    stage: str, df: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    agg_exprs = (expr.alias(name) for name, expr in metrics.items())
    wide_df = df.agg(F.lit(stage).alias("stage"), *agg_exprs)
    return wide_df.unpivot("stage", list(metrics), "item", "value")
