"""Data skew handling: hot key detection, broadcast size estimation and salted joins.

A single channel or video can account for a large share of a table. Aggregations tolerate this
through partial aggregation before the shuffle, but a join or a window would send all those rows
to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.aggregates import total

HOT_ROWS_SETTING = "spark.viewledger.hotKeyRows"
MIN_HOT_ROWS = 100_000

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000

BROADCAST_BYTES_SETTING = "spark.viewledger.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the key `columns`, identified by their hashes.

    These only affect how work is distributed across tasks, never the results.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contains_row(self) -> Column:
        """Return a non-null predicate that is true for rows with a hot key."""
        hashes = ", ".join(map(str, self.hashes))
        return F.expr(
            f"xxhash64({', '.join(self.columns)}) IN ({hashes})" if self else "false"
        )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> HotKeys:
    """Eagerly find keys with more rows than `threshold` or `spark.viewledger.hotKeyRows`.

    If neither is set, a key is hot when its row count exceeds both `MIN_HOT_ROWS` and the average
    number of rows per shuffle partition.
    """
    threshold = threshold or int(rows.sparkSession.conf.get(HOT_ROWS_SETTING, "0"))
    key_counts = rows.groupBy(F.xxhash64(*keys)).count()
    candidates = key_counts.filter(F.col("count") > (threshold or MIN_HOT_ROWS))
    top_keys = candidates.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    rows_per_partition = (
        rows.count() / shuffle_partitions(rows) if top_keys and not threshold else 0
    )
    return HotKeys(
        tuple(keys),
        tuple(key_hash for key_hash, count in top_keys if count > rows_per_partition),
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within `spark.viewledger.maxBroadcastBytes`.

    Assumes a flat schema and eagerly scans the data.
    """
    max_bytes = int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    size_exprs = [
        total(F.octet_length(name)) for name, dtype in rows.dtypes if dtype == "string"
    ]
    row_count, *string_bytes = rows.agg(F.count("*"), *size_exprs).first()
    return row_count * 8 * (1 + len(rows.columns)) + sum(string_bytes) <= max_bytes


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` fits the size limit. Otherwise joins shuffle as usual."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def lookup_join(
    rows: DataFrame, lookup: DataFrame, hot_keys: HotKeys, spread_by: str
) -> DataFrame:
    """Left-join `lookup` on `hot_keys.columns`, using null-safe equality.

    `lookup` must have few rows per key. Rows with a hot key are salted by the `spread_by` column
    across all shuffle partitions, and their lookup rows are replicated for each salt. Other keys
    are neither salted nor replicated.
    """
    value_cols = [name for name in lookup.columns if name not in hot_keys.columns]
    row_salt = lookup_salt = F.lit(0)
    if hot_keys:
        num_salts = F.when(hot_keys.contains_row(), shuffle_partitions(rows)).otherwise(
            1
        )
        row_salt = F.pmod(F.hash(spread_by), num_salts)
        lookup_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    left = rows.withColumn("_salt", row_salt).alias("rows")
    right = lookup.withColumn("_salt", lookup_salt).alias("lookup")
    key_conditions = [
        F.col(f"rows.{key}").eqNullSafe(F.col(f"lookup.{key}"))
        for key in hot_keys.columns
    ]
    joined = left.join(
        right, [*key_conditions, F.col("rows._salt") == F.col("lookup._salt")], "left"
    )
    return joined.select("rows.*", *(f"lookup.{name}" for name in value_cols)).drop(
        "_salt"
    )
