"""Data-quality checks on the raw feed, before casting and deduplication can mask errors."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.aggregates import total
from viewledger.functions.parsing import starts_with_date
from viewledger.operators.checks import RowCheck, evaluate, check_outcome, tally
from viewledger.operators.quality import freshness, integer_checks
from viewledger.operators.records import (
    REJECT_REASONS,
    FIELD_ALIASES,
    coalesce_aliases,
    normalize,
)


def check_raw_records(records: DataFrame) -> DataFrame:
    """Run format, missing-value and duplicate checks on raw records, returning one row per check.

    A single scan reduces the raw strings to flags, which are aggregated in stages: per record,
    per extract and video, and overall. The first two stages also detect duplicates.
    """
    has_alias_conflict = F.expr(
        " OR ".join(f"{alias} != {name}" for name, alias in FIELD_ALIASES.items())
    )
    coalesced = records.withColumns(
        {
            "conflict": has_alias_conflict,
            **{name: coalesce_aliases(name) for name in FIELD_ALIASES},
        }
    )
    error_checks = [
        RowCheck("missing_id", "video_id IS NULL"),
        *integer_checks(coalesced),
        RowCheck("date_format", ~starts_with_date(F.col("published_at"))),
    ]
    flags = {check.name: check.conditions()[0] for check in error_checks}
    flags["spelling_conflict"] = F.col("conflict")

    per_record = coalesced.groupBy(
        "record_id",
        "extract_id",
        "video_id",
        *(flag.alias(name) for name, flag in flags.items()),
    ).agg((F.count("*") > 1).alias("redelivered"))
    per_video = per_record.groupBy("extract_id", "video_id").agg(
        (F.count("video_id") > 1).cast("bigint").alias("duplicate_id"),
        *(F.count_if(name).alias(name) for name in ("redelivered", *flags)),
    )
    zero = F.lit(0)
    error_names = ["duplicate_id", *(check.name for check in error_checks)]
    warning_names = ["redelivered", "spelling_conflict"]
    return evaluate(
        per_video,
        [tally(name, failing=total(name), warning=zero) for name in error_names]
        + [tally(name, failing=zero, warning=total(name)) for name in warning_names],
    )


def daily_reject_rates(records: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Return the reject rate per extraction date and reason, and over the prior `lookback_days`."""
    validated = normalize(records).select(
        "record_id", F.to_date("extracted_at").alias("extraction_date"), "reject_reason"
    )
    per_reason = [
        F.struct(
            F.lit(reason).alias("reject_reason"),
            F.count("*").alias("records"),
            F.count_if(F.col("reject_reason") == reason).alias("rejected"),
        )
        for reason in REJECT_REASONS
    ]
    daily_counts = (
        validated.distinct()
        .groupBy("extraction_date")
        .agg(F.array(*per_reason).alias("counts"))
    )
    lookback_window = (
        Window.partitionBy("reject_reason")
        .orderBy(F.unix_date("extraction_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return daily_counts.select("extraction_date", F.inline("counts")).withColumns(
        {
            "reject_rate": F.try_divide("rejected", "records"),
            "prior_week_rate": F.sum("rejected").over(lookback_window)
            / F.sum("records").over(lookback_window),
        }
    )


def channel_freshness(records: DataFrame, now: datetime) -> DataFrame:
    """Report each channel's extraction freshness and number of missed extraction days."""
    with_handle = records.filter(F.isnotnull("channel_handle"))
    extracts = with_handle.groupBy(
        "channel_handle", "extract_id", F.to_date("extracted_at").alias("day")
    ).agg(F.max("extracted_at").alias("extracted_at"))
    # The set holds calendar days, so it stays small however many records a channel has.
    channels = extracts.groupBy("channel_handle").agg(
        F.count_distinct("extract_id").alias("extracts"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.sort_array(F.collect_set("day")).alias("days"),
    )
    days = F.col("days")
    span = F.datediff(F.array_max(days), F.array_min(days)) + 1
    gaps = F.transform(
        days, lambda day, index: F.datediff(day, F.get(days, index - 1)) - 1
    )
    return channels.select(
        "channel_handle",
        "extracts",
        "last_extracted_at",
        F.size(days).alias("days_seen"),
        (span - F.size(days)).alias("days_missed"),
        F.coalesce(F.array_max(gaps), F.lit(0)).alias("longest_gap_days"),
        check_outcome(*freshness("last_extracted_at", now).conditions()).alias(
            "outcome"
        ),
    )
