"""Column expressions for parsing, formatting and bucketing ISO 8601 durations such as `PT4M13S`.

Hours, minutes and seconds are parsed from the start of the string and trailing text is ignored.
Nulls and non-matching strings, including durations with a day component, are treated as zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Duration format returned by the video API; the capture groups are hours, minutes and seconds.
DURATION_PATTERN = "PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?"

# Length buckets as (label, exclusive upper bound in seconds) pairs.
LENGTH_BUCKETS = (
    ("Short (<1min)", 60),
    ("Medium (1-5min)", 300),
    ("Long (5-20min)", 1200),
)
LONGEST_BUCKET = "Extended (20min+)"

# Duration classes as (label, regex pattern) pairs.
DURATION_CLASSES = (
    ("Short (Under 10min)", "PT[0-9]+M"),
    ("Long (Over 1hr)", "PT[0-9]+H"),
)
OTHER_DURATION_CLASS = "Medium (10min-1hr)"


def duration_seconds(duration: Column) -> Column:
    """Convert a duration to seconds, returning null only on int overflow."""
    # Digit strings of any length cast to double, which is exact well beyond the int range.
    hours, minutes, seconds = (
        F.concat(F.lit("0"), digits).cast("double")
        for digits in _extract_duration_parts(duration)
    )
    return (hours * 3600 + minutes * 60 + seconds).try_cast("int")


def duration_readable(duration: Column) -> Column:
    """Format as `H:MM:SS`, or `M:SS` without hours. Units aren't normalized: `PT75M` is `75:00`."""
    hours, minutes, seconds = (
        F.ltrim(digits, F.lit("0")) for digits in _extract_duration_parts(duration)
    )
    prefix = F.when(hours == "", _zero_pad(minutes, 1)).otherwise(
        F.concat_ws(":", hours, _zero_pad(minutes, 2))
    )
    return F.concat_ws(":", prefix, _zero_pad(seconds, 2))


def length_category(seconds: Column) -> Column:
    """Bucket a `duration_seconds` result by length; null (overflow) maps to the longest bucket."""
    buckets = [
        F.when(seconds < upper_bound, label) for label, upper_bound in LENGTH_BUCKETS
    ]
    return F.coalesce(*buckets, F.lit(LONGEST_BUCKET))


def duration_class(duration: Column) -> Column:
    """Classify a duration by its leading unit.

    The labels are kept for compatibility with existing reports and are misleading: `PT75M` is
    labeled short and `PT30S` medium. New reports should use `length_category`.
    """
    classes = [
        F.when(duration.rlike(pattern), label) for label, pattern in DURATION_CLASSES
    ]
    return F.coalesce(*classes, F.lit(OTHER_DURATION_CLASS))


def _extract_duration_parts(duration: Column) -> list[Column]:
    duration_str = F.coalesce(duration, F.lit(""))
    return [
        F.regexp_extract(duration_str, rf"\A{DURATION_PATTERN}", group)
        for group in (1, 2, 3)
    ]


def _zero_pad(digits: Column, width: int) -> Column:
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
