"""Aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewledger.schemas import WIDE_INTEGER


def total(column: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def widen_for_sum(column: str) -> Column:
    """Cast an integer column to a type wide enough to sum without overflow."""
    return F.col(column).cast(WIDE_INTEGER)


def to_hundredths(column: str) -> Column:
    """Convert a scale-2 decimal to bigint hundredths, so sums are exact and don't overflow."""
    return (F.col(column) * 100).cast("bigint")


def mean_of_hundredths(sum_hundredths: Column, count: Column) -> Column:
    """Return the mean in original units from a sum of `to_hundredths`; null if `count` is 0."""
    return F.try_divide(sum_hundredths, count * 100)


def mean_percent(column: str) -> Column:
    """Return the mean of a scale-2 decimal column as a double, independent of row order."""
    return mean_of_hundredths(F.sum(to_hundredths(column)), F.count(column))
