"""Column constraints and defaults for the audited schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.schemas import COUNT_COLUMNS

# Maps each constraint name to its violation condition, in reporting order.
CONSTRAINTS = {
    "id_too_long": "length(video_id) > 50",
    "title_null": "title IS NULL",
    "published_null": "published_at IS NULL",
    "duration_null": "duration IS NULL",
    "duration_too_long": "length(duration) > 20",
}

_ANY_VIOLATED = f"({' OR '.join(CONSTRAINTS.values())})"


def with_default_counts(videos: DataFrame) -> DataFrame:
    """Add missing count columns with a default of 0. Nulls in existing columns are preserved."""
    missing_columns = [name for name in COUNT_COLUMNS if name not in videos.columns]
    return videos.withColumns(
        {name: F.lit(0).cast("bigint") for name in missing_columns}
    )


def conforming(videos: DataFrame) -> DataFrame:
    """Return the rows that violate no constraint."""
    return videos.filter(f"{_ANY_VIOLATED} IS NOT TRUE")


def find_constraint_violations(videos: DataFrame) -> DataFrame:
    """Return the invalid rows, with every violated constraint listed in `violations`."""
    violations = [
        F.when(F.expr(condition), name) for name, condition in CONSTRAINTS.items()
    ]
    return videos.filter(_ANY_VIOLATED).withColumn(
        "violations", F.array_compact(F.array(*violations))
    )
