"""Assign rows to shards by weighted hashing over a hierarchy of regions, racks and shards.

At each level, every child is scored as `-ln(u) / weight`, where `u` is a hash of the key and the
child's name, and the lowest score is selected ("straw" selection from Weil et al., "CRUSH", 2006,
with exponential draws). Selection probability is proportional to weight, and a child's score is
independent of its siblings. A weight change therefore moves rows only into or out of the subtrees
containing that shard, never between two others. The assignment is a single column expression
whose size doesn't depend on the number of shards.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.json_text import nested_literal
from viewledger.llm.frames import other_columns
from viewledger.operators.ordering import with_global_row_number

_LEVELS = ("region", "rack", "number")
_SUBTREES_SCHEMA_TEMPLATE = "array<struct<name string, weight double, below {}>>"
_TREE_SCHEMA = _SUBTREES_SCHEMA_TEMPLATE.format(
    _SUBTREES_SCHEMA_TEMPLATE.format(_SUBTREES_SCHEMA_TEMPLATE.format("int"))
)
_FRACTION_BITS = 52


@dataclass(frozen=True)
class Shard:
    """A leaf of the hierarchy. A rack's or region's weight is the sum of its shard weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_layout(
    num_shards: int, rack_shards: int = 2, region_racks: int = 2
) -> list[Shard]:
    """Return `num_shards` equally weighted shards, filling racks and regions sequentially.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    increases the whole region's weight, so some rows also move to the region's other shards.
    """
    racks = [number // rack_shards for number in range(num_shards)]
    return [
        Shard(number, f"region-{rack // region_racks}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for `key`. Null is treated like any other key.

    Shards with weight 0 receive no rows. Use the text as the key to co-locate identical texts.
    """
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must differ")
    if not all(0 <= shard.weight < math.inf for shard in layout):
        raise ValueError("weights must be finite and not negative")
    active_shards = [shard for shard in layout if shard.weight > 0]
    if not active_shards:
        raise ValueError("at least one shard needs a weight above 0")

    def traverse_tree(key_hash: Column) -> Column:
        node = nested_literal(_build_subtrees(active_shards, path=()), _TREE_SCHEMA)
        for _ in _LEVELS:
            node = _select_subtree(key_hash, node)
        return node

    # Wrap the key hash in an array so it is evaluated once, however many scores reference it.
    return F.transform(F.array(F.xxhash64(key)), traverse_tree)[0]


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot`, a consecutive 0-based index within the shard, ordered by `key`.

    Rows with equal keys, including nulls, share a shard but get distinct slots. Slots are computed
    over similarly sized range partitions, so no shard or key is forced through a single task.
    Existing `shard` and `slot` columns are replaced.
    """
    sharded_df = df.select(
        F.struct(*other_columns(df, ["shard", "slot"])).alias("row"),
        shard_for_key(F.col(key), layout).alias("shard"),
        F.col(key).alias("key"),
        F.monotonically_increasing_id().alias("arrival"),
    )
    numbered_df = with_global_row_number(
        sharded_df, ["shard", "key", "arrival"], "position"
    )
    # Safe to broadcast: at most one row per shard in the layout.
    offsets_df = F.broadcast(
        numbered_df.groupBy("shard").agg(F.min("position").alias("first"))
    )
    slot = F.col("position") - F.col("first")
    return numbered_df.join(offsets_df, "shard").select(
        "row.*", "shard", slot.alias("slot")
    )


def _build_subtrees(shards: Sequence[Shard], path: tuple) -> list[dict] | int:
    """Return the subtrees of the node at `path`, or the shard number if it is a leaf."""
    if len(path) == len(_LEVELS):
        return shards[0].number
    children = defaultdict(list)
    for shard in shards:
        children[(*path, getattr(shard, _LEVELS[len(path)]))].append(shard)
    return [
        {
            "name": json.dumps(child_path),
            "weight": math.fsum(shard.weight for shard in child_shards),
            "below": _build_subtrees(child_shards, child_path),
        }
        for child_path, child_shards in children.items()
    ]


def _select_subtree(key_hash: Column, subtrees: Column) -> Column:
    def score_subtree(subtree: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(key_hash, subtree["name"]), 64 - _FRACTION_BITS
        )
        score = -F.log((bits + 0.5) / float(1 << _FRACTION_BITS)) / subtree["weight"]
        return F.struct(score.alias("draw"), subtree["below"].alias("below"))

    return F.array_min(F.transform(subtrees, score_subtree))["below"]
