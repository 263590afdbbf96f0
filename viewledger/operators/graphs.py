"""Chain traversal and connected components at any scale, in a logarithmic number of joins.

Each iteration is checkpointed, so plans stay small and a lost executor costs one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.operators.skew import HotKeys, find_hot_keys, lookup_join
from viewledger.sources.scratch import checkpointed

# Chains with at most this many links are collected into a single row and traversed there.
SHORT_CHAIN_LINKS = 256


def traverse_chains(
    links: DataFrame,
    chain_keys: Sequence[str],
    start: str,
    max_short_links: int = SHORT_CHAIN_LINKS,
) -> DataFrame:
    """Return each `node` reachable from `start` once per chain, with its earliest `step`.

    `links` has the `chain_keys` columns and one row per `node`, whose `next` may be null.
    Reachable nodes do not need a row of their own.
    """
    chain_keys = list(chain_keys)
    sizes = links.groupBy(*chain_keys).count()
    long_chains = sizes.filter(F.col("count") > max_short_links).select(*chain_keys)
    if long_chains.isEmpty():
        return _traverse_short_chains(links, chain_keys, start)
    short_paths = _traverse_short_chains(
        links.join(long_chains, chain_keys, "left_anti"), chain_keys, start
    )
    start_nodes = long_chains.withColumns({"node": F.lit(start), "step": F.lit(0)})
    long_paths = _traverse_by_pointer_doubling(
        start_nodes, links.join(long_chains, chain_keys, "left_semi"), chain_keys
    )
    return short_paths.unionByName(long_paths)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node of its connected component.

    `edges` has the columns `node` and `other`. Roots themselves get no row. This is the
    alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    edges = checkpointed(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("other", "node"))
        # Large-star never increases a node's count of smaller neighbours, so reuse the hot keys.
        hot_keys = find_hot_keys(symmetric_edges, ["node"])
        edges = checkpointed(
            _small_star(_large_star(symmetric_edges, hot_keys), hot_keys)
        )
    return edges.withColumnRenamed("other", "root")


def _traverse_short_chains(
    links: DataFrame, chain_keys: list[str], start: str
) -> DataFrame:
    def append_successor(path: Column, _: Column) -> Column:
        return F.array_append(
            path, F.try_element_at("successors", F.element_at(path, -1))
        )

    successors = F.map_from_entries(F.collect_list(F.struct("node", "next")))
    initial_path = F.array(F.lit(start)).cast("array<string>")
    path = F.aggregate(F.map_keys("successors"), initial_path, append_successor)
    steps = F.posexplode(F.array_distinct(F.array_compact(path))).alias("step", "node")
    return (
        links.groupBy(*chain_keys)
        .agg(successors.alias("successors"))
        .select(*chain_keys, steps)
    )


def _traverse_by_pointer_doubling(
    visited: DataFrame, links: DataFrame, chain_keys: list[str]
) -> DataFrame:
    """Traverse chains by advancing every visited node `stride` links, then doubling `stride`."""
    node_keys = [*chain_keys, "node"]
    pointers = checkpointed(links.filter(F.isnotnull("next")))
    stride = 1
    while True:
        next_nodes = visited.join(pointers, node_keys).select(
            *chain_keys,
            F.col("next").alias("node"),
            (F.col("step") + stride).alias("step"),
        )
        combined = visited.unionByName(next_nodes)
        visited = checkpointed(
            combined.groupBy(*node_keys).agg(F.min("step").alias("step"))
        )
        stride *= 2
        if visited.filter(F.col("step") == stride - 1).isEmpty():
            return visited
        next_hops = pointers.select(
            *chain_keys, F.col("node").alias("next"), F.col("next").alias("beyond")
        )
        doubled = lookup_join(
            pointers, next_hops, find_hot_keys(pointers, [*chain_keys, "next"]), "node"
        )
        pointers = checkpointed(
            doubled.filter(F.isnotnull("beyond")).select(
                *node_keys, F.col("beyond").alias("next")
            )
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller node, and deduplicate."""
    non_loop_edges = edges.filter(F.col("node") != F.col("other"))
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return non_loop_edges.select(*endpoints).distinct()


def _with_min_neighbour(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("other"), F.col("node")).alias("least")
    )
    return lookup_join(edges, min_neighbours, hot_keys, spread_by="other")


def _large_star(symmetric_edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(symmetric_edges, hot_keys).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.col("least").alias("other")
    ).distinct()


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    endpoints = F.explode(F.array("node", "other")).alias("node")
    star_edges = _with_min_neighbour(edges, hot_keys).select(
        endpoints, F.col("least").alias("other")
    )
    return _canonicalize_edges(star_edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("side", "node")
    )
    is_non_leaf_child = (F.min("side") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_non_leaf_child.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
