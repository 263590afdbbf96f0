"""Helpers for timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc`, `date_format` and `lit(datetime)` all apply a time zone conversion, which
shifts values that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def utc_time(text: str) -> datetime:
    """Parse ISO 8601 text into a naive UTC datetime, assuming UTC if it has no offset."""
    dt = datetime.fromisoformat(text)
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp(dt: datetime) -> Column:
    """Return a `timestamp_ntz` literal for the naive UTC datetime `dt`."""
    if dt.tzinfo is not None:
        raise ValueError(f"times are UTC and carry no zone, got {dt.isoformat()}")
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def midnight(day: date) -> Column:
    """Return a `timestamp_ntz` literal for the start of `day`."""
    return timestamp(datetime.combine(day, time.min))


def month_start(ts: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(ts.cast("date"), "month")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def format_iso_timestamp(ts: Column) -> Column:
    """Format as `yyyy-MM-ddTHH:mm:ss`, adding six fractional digits if the fraction is nonzero."""
    text = F.translate(ts.cast("string"), " ", "T")
    full_width = len("yyyy-MM-ddTHH:mm:ss.SSSSSS")
    return F.when(text.contains("."), F.rpad(text, full_width, "0")).otherwise(text)
