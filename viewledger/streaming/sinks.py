"""Idempotent streaming sinks whose update cost scales with batch size."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from viewledger.operators.rows import last_per_key
from viewledger.operators.skew import broadcast_if_small
from viewledger.schemas import BIGINT, struct
from viewledger.sources.tables import Table

# Maximum number of lookup keys to collect and push down to the scan for data skipping.
MAX_PUSHED_KEYS = 1_000


class KeyedTable:
    """Merge-on-read table: batches append changed rows, and reads return the latest row per key.

    Compaction is tiered: every `fan_in` batches are merged into one load, every `fan_in` of those
    into one, and so on. Write amplification is thus logarithmic. Compacted loads are sorted by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        fan_in: int = 8,
    ):
        self.table = Table(spark, path, struct(schema, batch_id=BIGINT))
        self.columns = schema.names
        self.key = key
        self.fan_in = fan_in

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self.table.read()).select(*self.columns)

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the latest rows for `keys`. Small key sets are pushed down to skip data pages."""
        keys = keys.select(self.key)
        df = self.table.read()
        if len(key_rows := keys.take(MAX_PUSHED_KEYS + 1)) <= MAX_PUSHED_KEYS:
            df = df.filter(F.col(self.key).isin([key for (key,) in key_rows]))
        else:
            df = df.join(broadcast_if_small(keys), self.key, "left_semi")
        return self._latest(df).select(*self.columns)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes. `updates_df` must have one row per key."""
        self.table.append(_with_batch_id(updates_df, batch_id))
        # The target number of loads is the digit sum of the batch count in base `fan_in`.
        target_loads, quotient = 0, batch_id + 1
        while quotient:
            target_loads = target_loads + quotient % self.fan_in
            quotient = quotient // self.fan_in
        if len(self.table.folders()) > target_loads:
            self.table.merge_loads(
                target_loads - 1, lambda df: self._latest(df).orderBy(self.key)
            )
        self.table.reclaim()

    def _latest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, [self.key], ["batch_id"])


class RunningTotals:
    """Small table of integer metrics per `key`, each merged by its function in `aggregations`.

    The table stores the last applied batch ID, so a replayed batch is not applied twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: StructType,
        aggregations: Mapping[str, Callable[[str], Column]],
        kind: DataType = BIGINT,
    ):
        schema = struct(key, **dict.fromkeys(aggregations, kind), batch_id=BIGINT)
        self.table = Table(spark, path, schema)
        self.key = key.names
        self.figures = aggregations
        self.kind = kind

    def read(self) -> DataFrame:
        """Return the totals as of the latest batch."""
        return self.table.read().drop("batch_id")

    def add(self, updates_df: DataFrame, batch_id: int) -> None:
        """Merge in `updates_df`, which has the table's columns and any number of rows per key."""
        if not self.table.read().filter(F.col("batch_id") >= batch_id).isEmpty():
            # Spark only commits state when the batch is evaluated, so a replay must still run.
            updates_df.write.format("noop").mode("append").save()
            return
        agg_exprs = (
            agg_fn(name).cast(self.kind).alias(name)
            for name, agg_fn in self.figures.items()
        )
        totals_df = (
            updates_df.unionByName(self.read()).groupBy(*self.key).agg(*agg_exprs)
        )
        self.table.replace(_with_batch_id(totals_df, batch_id))
        self.table.reclaim()


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast(BIGINT))
