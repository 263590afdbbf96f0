"""Corpus-wide fingerprint aggregation without shuffling one row per fingerprint.

A corpus has about as many fingerprints as words. To compute an aggregate such as their frequency,
documents are partitioned into blocks of bounded size. Each block emits partial aggregates for its
*distinct* fingerprints, packed into one row per hash bucket. Each bucket merges the partials from
all blocks and returns updates in the same order, which are then cogrouped with the blocks. Each
fingerprint costs a few shuffled bytes, and even one in every document is sent only once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from viewledger.llm.arrays import factorize, from_binary, run_bounds, to_binary
from viewledger.llm.lots import SaltedRows, partition_id_from_lot
from viewledger.operators.skew import shuffle_partitions
from viewledger.sources.shipping import distribute_package

# Text bytes per block; a task needs about 20 times as much memory. There are as many buckets as
# blocks, so block size grows with the square root of the corpus size to keep packed rows full.
MIN_BLOCK_BYTES = 6 << 20
MAX_BLOCK_BYTES = 64 << 20

PARTIAL_AGGREGATES_SCHEMA = "block int, bucket int, tags binary, values binary"
_UPDATES_SCHEMA = "block int, bucket int, changes binary"


class DocumentBlocks:
    """Rows with `doc_id` and `text`, partitioned into `count` blocks. Measures text sizes eagerly.

    Duplicate texts, duplicate ids and heavily repeated rows are distributed like any other rows.
    The rows are shuffled once, however many passes a plan makes over them.
    """

    def __init__(self, df: DataFrame, block_bytes: int | None = None):
        distribute_package(df.sparkSession)
        salted = SaltedRows.of_documents(df)
        default_block_bytes = min(
            max(10 * math.isqrt(salted.total), MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
        )
        block_bytes = block_bytes or default_block_bytes
        min_blocks = max(math.ceil(salted.total / block_bytes), 1)
        self._tasks = min(min_blocks, shuffle_partitions(df))
        self.count = math.ceil(min_blocks / self._tasks) * self._tasks
        assigned = (
            salted.drawn(block_bytes)
            .withColumn("block", partition_id_from_lot(self.count))
            .drop("lot")
        )
        self._blocks = self._grouped(assigned, "block")

    def map(
        self, func: Callable[[pa.Table], pa.Table], schema: str | StructType
    ) -> DataFrame:
        """Apply `func` to each block."""
        return self._blocks.applyInArrow(func, schema)

    def answer(
        self, partials: DataFrame, aggregator: FingerprintAggregator
    ) -> DataFrame:
        """Merge partial aggregates by bucket with `aggregator` and return each block's updates."""
        return self._grouped(partials, "bucket").applyInArrow(
            lambda t: aggregator.answer(t), _UPDATES_SCHEMA
        )

    def map_with(
        self,
        updates: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup each block with its updates and apply `func` to the pair."""
        return self._blocks.cogroup(self._grouped(updates, "block")).applyInArrow(
            func, schema
        )

    def _grouped(self, df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(self._tasks, partition_col).groupBy(partition_col)


@dataclass(frozen=True)
class FingerprintAggregator:
    """Aggregates each fingerprint's values across all blocks with `np.add` or `np.minimum`."""

    buckets: int
    combine: np.ufunc
    value_type: type

    def report(
        self,
        block: pa.Table,
        fingerprints: np.ndarray,
        tags: np.ndarray,
        values: np.ndarray,
    ) -> pa.Table:
        """Pack a block's partial aggregates. `fingerprints` must be distinct and ascending.

        A fingerprint's high bits select its bucket. Within a bucket, it is identified by its entry
        in `tags`, which is either a single value or a row of values.
        """
        buckets = ((fingerprints >> 32) * self.buckets >> 32).astype(np.int32)
        bounds = run_bounds(buckets)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(bounds) - 1),
                "bucket": buckets[bounds[:-1]],
                "tags": to_binary(tags.ravel(), bounds * math.prod(tags.shape[1:])),
                "values": to_binary(values.astype(self.value_type), bounds),
            }
        )

    def answer(self, partials: pa.Table) -> pa.Table:
        """Return the XOR delta between each partial value and its global aggregate (usually 0)."""
        values, bounds = from_binary(partials["values"], self.value_type)
        tag_bytes, _ = from_binary(partials["tags"])
        tag_width = len(tag_bytes) // len(values)
        tag_type = pa.uint32() if tag_width == 4 else pa.binary(tag_width)
        tags = pa.Array.from_buffers(
            tag_type, len(values), [None, pa.py_buffer(tag_bytes)]
        )
        distinct_tags, tag_indices = factorize(tags)
        max_value = np.iinfo(self.value_type).max
        aggregates = np.full(
            len(distinct_tags), 0 if self.combine is np.add else max_value, np.int64
        )
        self.combine.at(aggregates, tag_indices, values.astype(np.int64))
        deltas = (
            np.minimum(aggregates, max_value).astype(self.value_type)[tag_indices]
            ^ values
        )
        keys = partials.select(["block", "bucket"])
        return keys.append_column("changes", to_binary(deltas, bounds))

    def combined(self, values: np.ndarray, updates: pa.Table) -> np.ndarray:
        """Apply `updates` to a block's partial `values` to get the corpus-wide aggregates."""
        deltas, _ = from_binary(updates.sort_by("bucket")["changes"], self.value_type)
        return values.astype(self.value_type) ^ deltas


def short_tags(fingerprints: np.ndarray) -> np.ndarray:
    """Return four-byte tags. Up to a few per thousand collide in a bucket, which may inflate counts.

    Counts are never underestimated, and all blocks receive the same count.
    """
    return fingerprints.astype(np.uint32)
