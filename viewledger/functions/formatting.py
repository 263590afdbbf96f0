"""Number formatting for the dashboard. Null inputs return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_text(count: Column) -> Column:
    """Format a count with thousands separators, e.g. `1,234`."""
    return F.format_number(count, 0)


def percent_text(rate: Column) -> Column:
    """Format a decimal of scale 2 with a percent sign, e.g. `0.50%`."""
    return F.concat(rate.cast("string"), F.lit("%"))
