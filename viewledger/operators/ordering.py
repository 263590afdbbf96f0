"""Window functions over a whole table, or over groups of any size.

Data too large for one task is range-partitioned into consecutive ranges of similar size. Each
partition is processed independently, and a broadcast summary of each partition supplies the
values needed across partition boundaries. Groups without a hot key use a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewledger.operators.skew import HotKeys
from viewledger.sources.scratch import checkpointed

_SLICE_COLUMN = "_slice"
_GROUP_COLUMN = "_group"


@dataclass(frozen=True)
class GroupWindow:
    """Window functions partitioned by `keys`. `order` must be unique within each group."""

    keys: Sequence[str]
    order: str

    def with_neighbours(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `previous` and `next` structs with the lag and lead of `columns` in each group."""
        values = F.struct(*columns)
        window = self._window()
        return df.withColumns(
            {
                "previous": F.lag(values).over(window),
                "next": F.lead(values).over(window),
            }
        )

    def with_running_total(
        self, df: DataFrame, amount: Column, output_col: str
    ) -> DataFrame:
        """Add the running total of `amount` within each group. `amount` must not be null."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(output_col, F.sum(amount).over(running_window))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.order)


class _HotGroupWindow(GroupWindow):
    """A `GroupWindow` for a bounded number of skewed groups that each span many tasks."""

    def with_neighbours(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        partitioned, local_window = self._slice(df)
        boundary_row = F.struct(_GROUP_COLUMN, F.struct(*columns).alias("values"))
        sort_key = F.struct(_GROUP_COLUMN, self.order)
        boundary_window = Window.orderBy(_SLICE_COLUMN)
        boundaries = partitioned.groupBy(_SLICE_COLUMN).agg(
            F.lag(F.max_by(boundary_row, sort_key))
            .over(boundary_window)
            .alias("_previous"),
            F.lead(F.min_by(boundary_row, sort_key))
            .over(boundary_window)
            .alias("_next"),
        )
        joined = local_window.with_neighbours(partitioned, columns).join(
            F.broadcast(boundaries), _SLICE_COLUMN
        )

        def coalesce_neighbour(direction: str) -> Column:
            neighbour = F.col(f"_{direction}")
            same_group = neighbour[_GROUP_COLUMN] == F.col(_GROUP_COLUMN)
            return F.coalesce(direction, F.when(same_group, neighbour["values"])).alias(
                direction
            )

        return joined.select(
            *df.columns, coalesce_neighbour("previous"), coalesce_neighbour("next")
        )

    def with_running_total(
        self, df: DataFrame, amount: Column, output_col: str
    ) -> DataFrame:
        partitioned, local_window = self._slice(df)
        # One row per group, plus one for each partition boundary that splits a group.
        subtotals = partitioned.groupBy(_SLICE_COLUMN, _GROUP_COLUMN).agg(
            F.sum(amount).alias("amount")
        )
        offset = sum_preceding(
            "amount", Window.partitionBy(_GROUP_COLUMN).orderBy(_SLICE_COLUMN)
        )
        offsets = F.broadcast(
            subtotals.select(_SLICE_COLUMN, _GROUP_COLUMN, offset.alias("_carry"))
        )
        joined = local_window.with_running_total(partitioned, amount, output_col).join(
            offsets, [_SLICE_COLUMN, _GROUP_COLUMN]
        )
        return joined.select(
            *df.columns, (F.col(output_col) + F.col("_carry")).alias(output_col)
        )

    def _slice(self, df: DataFrame) -> tuple[DataFrame, GroupWindow]:
        """Return the range-partitioned rows and a window over each group within a partition."""
        keyed = df.withColumn(_GROUP_COLUMN, F.struct(*self.keys))
        partitioned = checkpointed(_range_partition(keyed, [*self.keys, self.order]))
        return partitioned, GroupWindow([_SLICE_COLUMN, _GROUP_COLUMN], self.order)


def apply_over_groups(
    df: DataFrame,
    hot_keys: HotKeys,
    order: str,
    transform: Callable[[DataFrame, GroupWindow], DataFrame],
) -> DataFrame:
    """Apply `transform` separately to the regular and hot groups of `hot_keys.columns`."""
    regular_df = transform(
        df.filter(~hot_keys.contains_row()), GroupWindow(hot_keys.columns, order)
    )
    if not hot_keys:
        return regular_df
    hot_df = transform(
        df.filter(hot_keys.contains_row()), _HotGroupWindow(hot_keys.columns, order)
    )
    return regular_df.unionByName(hot_df)


def with_group_row_number(
    df: DataFrame, hot_keys: HotKeys, order: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group of `hot_keys.columns`. `order` must have no ties."""
    return apply_over_groups(
        df,
        hot_keys,
        order,
        lambda subset, window: window.with_running_total(subset, F.lit(1), output_col),
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number over the whole table, sorted by `order`, which must have no ties."""
    sorted_df = _range_partition(df, order).sortWithinPartitions(*order)
    partitioned = checkpointed(
        sorted_df.withColumn("_row", F.monotonically_increasing_id())
    )
    partition_stats = partitioned.groupBy(_SLICE_COLUMN).agg(
        F.count("*").alias("size"), F.min("_row").alias("first")
    )
    offset = sum_preceding("size", Window.orderBy(_SLICE_COLUMN)) - F.col("first") + 1
    offsets = partition_stats.select(_SLICE_COLUMN, offset.alias("_shift"))
    row_number = F.col("_row") + F.col("_shift")
    return partitioned.join(F.broadcast(offsets), _SLICE_COLUMN).select(
        *df.columns, row_number.alias(output_col)
    )


def sum_preceding(amount: Column | str, window: WindowSpec) -> Column:
    """Sum `amount` over the preceding rows of an ordered window, returning 0 for the first row."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(preceding_window), F.lit(0))


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order` and add the partition ID.

    Spark resamples the range boundaries on every evaluation, so callers must checkpoint the result.
    """
    return df.repartitionByRange(*order).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )
