"""Parsing and validation of raw extracted records for staging.

The same rules apply to records that arrive row by row and to those in extract files. Only null
counts as missing; an empty string is a value. Negative counts and malformed IDs are accepted here
and left to the quality checks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.parsing import parse_count, parse_timestamp
from viewledger.operators.rows import (
    first_per_key,
    last_per_key,
    with_column_evaluated_once,
)
from viewledger.schemas import COUNT_COLUMNS, STAGING_COLUMNS
from viewledger.sources.scratch import checkpointed

# Short aliases that raw records may use for staging columns. The alias takes precedence.
FIELD_ALIASES = {
    "video_id": "id",
    "view_count": "views",
    "like_count": "likes",
    "comment_count": "comments",
}

# Reject reasons in order of precedence, mapped to the parsed fields that must not be null.
REJECT_REASONS = {
    "missing_id": ("video_id",),
    "missing_title": ("title",),
    "bad_date": ("published_at",),
    "missing_duration": ("duration",),
    "bad_count": COUNT_COLUMNS,
}

ARRIVAL_ORDER = ("landed_at", "record_id")
EXTRACTION_ORDER = ("extracted_at", "record_id")


def coalesce_aliases(name: str, get_field: Callable[[str], Column] = F.col) -> Column:
    """Return the raw string for the staging column `name`, preferring its alias if not null."""
    return F.coalesce(get_field(FIELD_ALIASES[name]), get_field(name))


def parse_record(get_field: Callable[[str], Column]) -> Column:
    """Parse raw fields into a staging struct. Missing counts become 0 and invalid values null."""
    counts = [
        parse_count(F.coalesce(coalesce_aliases(name, get_field), F.lit("0"))).alias(
            name
        )
        for name in COUNT_COLUMNS
    ]
    return F.struct(
        coalesce_aliases("video_id", get_field).alias("video_id"),
        get_field("title").alias("title"),
        parse_timestamp(get_field("published_at")).alias("published_at"),
        get_field("duration").alias("duration"),
        *counts,
    )


def reject_reason(parsed: Column) -> Column:
    """Return the reject reason for a `parse_record` result, or null if it is valid."""
    return F.coalesce(
        *(
            F.when(parsed[name].isNull(), reason)
            for reason, required_fields in REJECT_REASONS.items()
            for name in required_fields
        )
    )


def normalize(
    records: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Parse every input row, adding `reject_reason` and passing through the raw `keep` columns.

    Requires no shuffle and supports streaming. With `strict`, an invalid record fails the job.
    """
    # Project the `keep` columns first, or Spark would read the whole struct for a nested field.
    projected = records.withColumn("kept", F.struct(*keep))
    validated = with_column_evaluated_once(
        projected, "typed", parse_record(F.col)
    ).withColumn("reject_reason", reject_reason(F.col("typed")))
    if strict:
        message = F.format_string(
            "record %d is rejected: %s", "record_id", "reject_reason"
        )
        validated = validated.filter(
            F.isnull(F.assert_true(F.isnull("reject_reason"), message))
        )
    staging_cols = [
        name if name == "channel_handle" else f"typed.{name}"
        for name in STAGING_COLUMNS
    ]
    metadata_cols = ["record_id", "extracted_at", "landed_at"]
    return validated.select(*metadata_cols, *staging_cols, "reject_reason", "kept.*")


def get_accepted_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the parsed rows that pass validation. Redelivered rows are not deduplicated."""
    return (
        normalize(records, keep).filter(F.isnull("reject_reason")).drop("reject_reason")
    )


def deduplicate_and_split_rejects(
    records: DataFrame, latest: bool
) -> tuple[DataFrame, DataFrame]:
    """Return one parsed row per video, and the deduplicated rejects with their raw values.

    Keeps each video's first accepted record by arrival time or, with `latest`, its most recently
    extracted one. Both results are computed eagerly from a single scan and a single shuffle.
    """
    is_rejected = F.isnotnull("reject_reason")
    validated = normalize(
        records.withColumn("raw", F.struct("*")), keep=["raw"]
    ).withColumns(
        {
            "rejected_id": F.when(is_rejected, F.col("record_id")),
            "raw": F.when(is_rejected, F.col("raw")),
        }
    )
    deduplicate, order = (
        (last_per_key, EXTRACTION_ORDER) if latest else (first_per_key, ARRIVAL_ORDER)
    )
    deduped = checkpointed(deduplicate(validated, ["video_id", "rejected_id"], order))
    return deduped.filter(~is_rejected), deduped.filter(is_rejected).select(
        "raw.*", "reject_reason"
    )


def drop_redelivered_records(records: DataFrame) -> DataFrame:
    """Deduplicate by `record_id`. Redelivered rows are exact copies."""
    return records.dropDuplicates(["record_id"])


def latest_per_video(accepted_records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` of each video's most recently extracted row from `get_accepted_records`."""
    projected = accepted_records.select("video_id", *EXTRACTION_ORDER, *columns)
    return last_per_key(projected, ["video_id"], EXTRACTION_ORDER)
