"""Strict parsers for raw fields of extracted records. Invalid values return null and never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = "[+-]?[0-9]+"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"
_ZONE = "(?:Z|[+-][0-9]{2}:[0-9]{2})"


def matches(text: Column, pattern: str) -> Column:
    """Check whether `text` fully matches `pattern`. Unlike `$`, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_integer(text: Column) -> Column:
    """Check whether `text` consists only of an optional sign and ASCII digits, of any length."""
    return matches(text, _INTEGER)


def parse_count(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring leading and trailing spaces."""
    return F.when(matches(text, f" *{_INTEGER} *"), text.try_cast("bigint"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp. Any time zone offset is discarded, not applied."""
    local_datetime_pattern = rf"\A(?:{_DATE}\z|{_DATE}[T ]{_TIME}(?={_ZONE}?\z))"
    return F.regexp_extract(text, local_datetime_pattern, 0).try_cast("timestamp_ntz")


def starts_with_date(text: Column) -> Column:
    """Check whether `text` starts with a valid `yyyy-MM-dd` date; return null for null input."""
    date_part = F.substring(text, 1, len("yyyy-MM-dd"))
    return F.when(text.isNotNull(), parse_timestamp(date_part).isNotNull())
