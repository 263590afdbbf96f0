"""DataFrame helpers for deduplication, top-N selection and column evaluation."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order`, using partial aggregation before the shuffle."""
    return _one_per_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`, using partial aggregation before the shuffle."""
    return _one_per_key(rows, keys, order, F.max_by)


def top_n(rows: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first `limit` rows by `order` with their rank (`place`), avoiding a full sort."""
    top_rows = rows.orderBy(*order).limit(limit)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key by `order`, with their rank (`place`).

    Up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark applies the limit in
    every task before the shuffle, so the size of a group doesn't matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)


def with_column_evaluated_once(
    rows: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column like `withColumn`, but evaluate `expr` only once per row.

    Spark inlines a column's expression into every filter on that column, which would repeat
    expensive parsing. Wrapping the expression in a generator prevents this.
    """
    return rows.withColumn(output_col, F.explode(F.array(expr)))


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduped = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("chosen")
    )
    return deduped.select(*keys, "chosen.*")
