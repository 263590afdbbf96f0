"""Balanced row partitioning that stays deterministic across task retries.

Hashing row content achieves both, unless a row has enough duplicates to skew a partition. Only
those rows are salted by row position instead, and are checkpointed to keep their salts stable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.operators.skew import broadcast_if_small
from viewledger.sources.scratch import checkpointed

# Duplicates of a row stay in one partition up to this fraction of the target task size.
MAX_REPEATED_SHARE = 1 / 8

_ROW_OVERHEAD_BYTES = 32


class SaltedRows:
    """Rows hashed by `keys` for partitioning. Eagerly computes `total`, the sum of `size`."""

    def __init__(self, df: DataFrame, keys: Sequence[str], size: Column):
        self._rows = df.withColumn("lot", F.xxhash64(*keys))
        self._sizes = self._rows.groupBy("lot").agg(
            F.sum(size).alias("size"), (F.sum(size) - F.max(size)).alias("repeated")
        )
        total, max_duplicate_size = self._sizes.agg(
            F.sum("size"), F.max("repeated")
        ).first()
        self.total = total or 0
        self._most_repeated = max_duplicate_size or 0

    @classmethod
    def of_documents(cls, df: DataFrame) -> SaltedRows:
        """Create an instance keyed by `doc_id` and `text`, with sizes in bytes."""
        size = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
            + _ROW_OVERHEAD_BYTES
        )
        return cls(df, ["doc_id", "text"], size)

    def drawn(self, task_size: int) -> DataFrame:
        """Return all rows with `lot`, a 64-bit partition key for tasks of `task_size`."""
        skew_threshold = task_size * MAX_REPEATED_SHARE
        if self._most_repeated <= skew_threshold:
            return self._rows
        hot_keys = self._sizes.filter(F.col("repeated") > skew_threshold).select("lot")
        hot_keys = broadcast_if_small(checkpointed(hot_keys))
        salt = F.xxhash64(F.monotonically_increasing_id())
        salted_df = self._rows.join(hot_keys, "lot", "left_semi").withColumn(
            "lot", salt
        )
        return self._rows.join(hot_keys, "lot", "left_anti").unionByName(
            checkpointed(salted_df)
        )


def partition_id_from_lot(num_partitions: int) -> Column:
    """Map each row's `lot` uniformly to a partition id in `[0, num_partitions)`."""
    return F.pmod("lot", F.lit(num_partitions)).cast("int")
