"""Distributed computation of exact percentiles and ranks for integer columns.

Spark's built-in `percentile` merges all distinct values of a group in one task's memory. This
module first counts values in narrow logarithmic bands. The counts identify the band containing
the target rank, and only that band is processed further.

A percentile lies at the zero-based position `percent / 100 * (n - 1)` of the sorted non-null
values, and is linearly interpolated between the two adjacent values.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from viewledger.operators.ordering import sum_preceding
from viewledger.operators.skew import HotKeys

# Each band has a relative width of about 0.5%, and 16,129 bands cover all 64-bit integers.
BANDS_PER_DOUBLING = 128
# Each refinement pass of `exact_percentile` splits the remaining range into at most 2**12 buckets.
BITS_PER_PASS = 12


def exact_percentile(df: DataFrame, column: str, percent: int) -> Decimal | None:
    """Eagerly compute the percentile of `column` over the whole table, or None if it has no values.

    Each pass scans one column and collects a histogram of bounded size. Realistic counts need two
    or three passes, and the full 64-bit range needs six.
    """
    return exact_percentile_with_count(df, column, percent)[1]


def exact_percentile_with_count(
    df: DataFrame, column: str, percent: int
) -> tuple[int, Decimal | None]:
    """Return the non-null count of `column`, taken from the first pass, and `exact_percentile`."""
    buckets = _histogram(df.filter(F.isnotnull(column)), column, _band(F.col(column)))
    count = sum(bucket.size for bucket in buckets)
    position = divmod((count - 1) * percent, 100)
    return count, (
        _refine_percentile(df, column, buckets, *position) if buckets else None
    )


def grouped_percentile(
    df: DataFrame, hot_keys: HotKeys, column: str, percent: int
) -> DataFrame:
    """Compute the decimal `percentile` of `column` per group of `hot_keys.columns`.

    Groups with only null values are omitted. Regular groups are sorted in a single shuffle; only
    hot groups use banding.
    """
    keys = hot_keys.columns
    values = df.filter(F.isnotnull(column)).select(*keys, column)
    window = Window.partitionBy(*keys)
    rank_cols = {
        "below": F.row_number().over(window.orderBy(column)) - 1,
        "n": F.count("*").over(window),
    }
    regular_percentiles = _interpolate(
        values.filter(~hot_keys.contains_row()).withColumns(rank_cols),
        keys,
        column,
        percent,
    )
    if not hot_keys:
        return regular_percentiles
    hot_counts = values.filter(hot_keys.contains_row()).groupBy(*keys, column).count()
    return regular_percentiles.unionByName(
        percentile_of_counts(hot_counts, keys, column, percent)
    )


def percentile_of_counts(
    value_counts: DataFrame, keys: Sequence[str], column: str, percent: int
) -> DataFrame:
    """Compute the `percentile` per group from non-null values and their frequencies in `count`.

    Groups may be of any size, but the caller must bound the number of groups: two bands per group
    are broadcast to avoid shuffling the values in the other bands.
    """
    banded = _with_bands(value_counts, keys, column)
    bands = _band_offsets(banded).withColumn(
        "n", F.sum("size").over(Window.partitionBy("_group"))
    )
    rank, offset = _rank(percent), F.col("offset")
    target_bands = bands.filter((offset <= rank + 1) & (offset + F.col("size") > rank))
    return _interpolate(
        _with_rank_counts(banded, F.broadcast(target_bands), column),
        keys,
        column,
        percent,
    )


def with_count_below(
    value_counts: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Add `below` and `tied`: the total `count` of smaller and of equal values in the group.

    Each row holds a non-null value and its frequency in `count`. Assumes that few rows in a group
    share a value.
    """
    banded = _with_bands(value_counts, keys, column)
    ranked = _with_rank_counts(banded, _band_offsets(banded), column)
    return ranked.select(*value_counts.columns, "below", "tied")


def _refine_percentile(
    df: DataFrame, column: str, buckets: list[Row], rank: int, remainder: int
) -> Decimal:
    """Refine the histogram and interpolate `remainder` percent from `rank` to the next value."""
    value = F.col(column)
    while True:
        cumulative_counts = list(accumulate(bucket.size for bucket in buckets))
        index = bisect_right(cumulative_counts, rank)
        size, low, high = buckets[index]
        if rank == cumulative_counts[index] - 1:
            next_value = buckets[index + 1].low if remainder else high
            return high + Decimal((next_value - high) * remainder) / 100
        if low == high:
            return Decimal(low)
        rank -= cumulative_counts[index] - size
        shift = max((high - low).bit_length() - BITS_PER_PASS, 0)
        bucket_df = df.filter(value.between(low, high))
        buckets = _histogram(bucket_df, column, F.shiftright(value - low, shift))


def _rank(percent: int) -> Column:
    """Return the integer part of the percentile's position among `n` values."""
    return F.expr(f"(n - 1) * {percent:d} div 100")


def _interpolate(
    ranked: DataFrame, keys: Sequence[str], column: str, percent: int
) -> DataFrame:
    """Interpolate the percentile from rows with a group size `n` and a `below` count."""
    value = F.col(column)
    below = F.col("below")
    rank = _rank(percent)
    low = F.max(F.when(below <= rank, value)).cast("decimal(19,0)")
    high = F.max(F.when(below <= rank + 1, value))
    fraction = ((F.max("n") - 1) * percent % 100).cast("decimal(2,0)") * F.lit(
        Decimal("0.01")
    )
    return ranked.groupBy(*keys).agg(
        (low + (high - low) * fraction).alias("percentile")
    )


def _band(value: Column) -> Column:
    """Return the logarithmic band index, which is monotonically non-decreasing in `value`."""
    magnitude = F.floor(F.log2(F.abs(value.cast("double")) + 1) * BANDS_PER_DOUBLING)
    # A nullable join key would add a filter to one side and stop both sides from sharing a scan.
    return F.coalesce(F.when(value < 0, -magnitude), magnitude, F.lit(0))


def _histogram(df: DataFrame, column: str, bucket_id: Column) -> list[Row]:
    buckets = df.groupBy(bucket_id.alias("cell")).agg(
        F.count("*").alias("size"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    )
    return sorted(buckets.drop("cell").collect(), key=lambda bucket: bucket.low)


def _with_bands(value_counts: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    # Wrap the group keys in a struct so that joins on them are null-safe.
    return value_counts.withColumns(
        {"_group": F.struct(*keys), "_band": _band(F.col(column))}
    )


def _band_offsets(banded: DataFrame) -> DataFrame:
    bands = banded.groupBy("_group", "_band").agg(F.sum("count").alias("size"))
    window = Window.partitionBy("_group").orderBy("_band")
    return bands.withColumn("offset", sum_preceding("size", window))


def _with_rank_counts(banded: DataFrame, bands: DataFrame, column: str) -> DataFrame:
    window = Window.partitionBy("_group", "_band").orderBy(column)
    running_count = F.sum("count").over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tie_count = F.sum("count").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    joined = banded.join(bands, ["_group", "_band"])
    return joined.withColumns(
        {"below": F.col("offset") + running_count - tie_count, "tied": tie_count}
    )
