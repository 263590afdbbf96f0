"""Exact top-k search by inner product, with a KD-tree on each shard of the vectors.

Each query first searches its home shard. The kth score from that shard is a lower bound for all
other shards, which use it to prune their trees from the root and to filter their hits. Queries are
split into blocks, so a task holds one shard and one block regardless of table size.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.llm.kd_tree import NO_SCORE, KdTree
from viewledger.llm.lots import SaltedRows, partition_id_from_lot
from viewledger.llm.vectors import is_finite, to_matrix
from viewledger.sources.scratch import checkpointed
from viewledger.sources.shipping import distribute_package

TOP_K = 10
SCALE = 1024

# Vector components per shard or query block: 16,384 vectors of 64 dimensions.
SHARD_VALUES = 1 << 20

# The score of two scaled vectors fits in 64 bits if the product of their norms is below this limit.
_MAX_NORM_PRODUCT = 9e18

_OVERFLOW_MESSAGE = (
    "the score of the vectors %d and %d exceeds 64 bits; use a smaller scale"
)

_HITS_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("query", "query_id", "vec_id", "score")}
)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = TOP_K,
    scale: float = SCALE,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each component `x` is
    quantized to `floor(scale * x)`, so scores are exact integers. Ties go to the smaller id. A query
    is compared with candidates of the same dimension, excluding those with its own id. If fewer
    than `k` qualify, all are returned.

    Rows are skipped if the id is null, or the vector is null, empty, or has a null or non-finite
    component. If a top-k score overflows 64 bits, the search fails with an error naming the pair.
    Inputs are not deduplicated: a duplicate query gets its results twice, and a duplicate
    candidate occupies two ranks.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distribute_package(queries.sparkSession)
    salted = SaltedRows(
        _filter_valid_vectors(candidates),
        ["vec_id", "embedding"],
        F.array_size("embedding"),
    )
    indexed_queries = _filter_valid_vectors(queries).withColumn(
        "query", F.monotonically_increasing_id()
    )
    valid_queries = checkpointed(indexed_queries)
    query_values = valid_queries.agg(F.sum(F.array_size("embedding"))).first()[0]
    num_shards = _num_partitions(salted.total, shard_values)
    num_blocks = _num_partitions(query_values, shard_values)
    points = (
        salted.drawn(shard_values)
        .withColumn("shard", partition_id_from_lot(num_shards))
        .drop("lot")
    )
    valid_queries = valid_queries.withColumn(
        "home", _hash_partition_id(num_shards, "query")
    )

    home_queries = valid_queries.withColumns(
        {"shard": F.col("home"), "floor": F.lit(NO_SCORE)}
    )
    hits = _search_shards(
        home_queries, points, math.ceil(num_blocks / num_shards), k, scale
    )
    if num_shards > 1:
        hits = checkpointed(hits)
        kth_score = F.when(F.count("score") == k, F.min("score")).alias("floor")
        bounded_queries = valid_queries.join(
            hits.groupBy("query").agg(kth_score), "query", "left"
        )
        fanout_queries = bounded_queries.withColumn(
            "shard", _explode_partition_ids(num_shards)
        ).filter("shard != home")
        hits = hits.union(_search_shards(fanout_queries, points, num_blocks, k, scale))
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    overflow = F.raise_error(F.format_string(_OVERFLOW_MESSAGE, "query_id", "vec_id"))
    return ranked.select(
        "query_id", "rank", "vec_id", F.coalesce("score", overflow).alias("score")
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(
        F.isnotnull("vec_id") & is_finite(F.col("embedding").cast("array<double>"))
    )
    return valid_df.select(F.col("vec_id").cast("long"), "embedding")


def _num_partitions(total_values: int | None, values_per_partition: int) -> int:
    return math.ceil((total_values or 1) / values_per_partition)


def _hash_partition_id(num_partitions: int, *keys: Column | str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _search_shards(
    queries: DataFrame, points: DataFrame, num_blocks: int, k: int, scale: float
) -> DataFrame:
    """Return the top hits in each query's `shard`, pruning with its `floor` score if set."""

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_dims, point_dims = (
            pc.list_value_length(table["embedding"]) for table in (block, shard)
        )
        hits = [_HITS_SCHEMA.empty_table()]
        for dim in set(pc.unique(query_dims).to_pylist()) & set(
            pc.unique(point_dims).to_pylist()
        ):
            same_dim_tables = block.filter(pc.equal(query_dims, dim)), shard.filter(
                pc.equal(point_dims, dim)
            )
            hits.append(_find_top_hits(*same_dim_tables, k, scale))
        return pa.concat_tables(hits)

    query_blocks = queries.withColumn(
        "block", _hash_partition_id(num_blocks, F.lit("block"), "query")
    )
    replicated_points = points.withColumn("block", _explode_partition_ids(num_blocks))
    cogrouped = query_blocks.groupBy("shard", "block").cogroup(
        replicated_points.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_shard, ", ".join(f"{name} long" for name in _HITS_SCHEMA.names)
    )


def _quantize_embeddings(table: pa.Table, scale: float) -> np.ndarray:
    return np.floor(to_matrix(table["embedding"]).astype(np.float64) * scale)


def _find_top_hits(
    queries: pa.Table, points: pa.Table, k: int, scale: float
) -> pa.Table:
    """Find each query's top hits with a KD-tree, or by brute force where scores could overflow."""
    query_norms, point_norms = (
        np.linalg.norm(_quantize_embeddings(table, scale), axis=1) + 1
        for table in (queries, points)
    )
    if query_norms.max() * point_norms.max() < _MAX_NORM_PRODUCT:
        return _search_tree(queries, points, k, scale)
    is_safe_query, is_safe_point = (
        norms < math.sqrt(_MAX_NORM_PRODUCT) for norms in (query_norms, point_norms)
    )
    searches = [
        (_search_tree, queries.filter(is_safe_query), points.filter(is_safe_point)),
        (
            _search_brute_force,
            queries.filter(is_safe_query),
            points.filter(~is_safe_point),
        ),
        (_search_brute_force, queries.filter(~is_safe_query), points),
    ]
    results = [
        search(query_rows, point_rows, k, scale)
        for search, query_rows, point_rows in searches
        if query_rows and point_rows
    ]
    sort_keys = [
        ("query", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    hits = pa.concat_tables(results).sort_by(sort_keys)
    query_keys = hits["query"].to_numpy()
    return hits.filter(
        np.arange(len(hits)) - np.searchsorted(query_keys, query_keys) < k
    )


def _search_brute_force(
    queries: pa.Table, points: pa.Table, k: int, scale: float
) -> pa.Table:
    """Find each query's top hits using arbitrary-precision integers.

    Scores below the int64 range become null instead of raising, as better hits may displace them.
    """

    def to_int_vectors(table: pa.Table) -> list[tuple[int, list[int]]]:
        vectors = ([*map(int, vector)] for vector in _quantize_embeddings(table, scale))
        return list(zip(table["vec_id"].to_pylist(), vectors))

    candidates, hits = to_int_vectors(points), []
    for query, (query_id, vector) in zip(
        queries["query"].to_pylist(), to_int_vectors(queries)
    ):
        scored = (
            (point_id, math.sumprod(vector, point))
            for point_id, point in candidates
            if point_id != query_id
        )
        for vec_id, score in heapq.nsmallest(
            k, scored, key=lambda hit: (-hit[1], hit[0])
        ):
            if score >= 2**63:
                raise OverflowError(_OVERFLOW_MESSAGE % (query_id, vec_id))
            hits.append((query, query_id, vec_id, score if score >= -(2**63) else None))
    return pa.Table.from_pylist(
        [dict(zip(_HITS_SCHEMA.names, hit)) for hit in hits], _HITS_SCHEMA
    )


def _search_tree(queries: pa.Table, points: pa.Table, k: int, scale: float) -> pa.Table:
    def quantize_to_int64(table: pa.Table) -> np.ndarray:
        return _quantize_embeddings(table, scale).astype(np.int64)

    tree = KdTree(quantize_to_int64(points), points["vec_id"].to_numpy())
    query_ids = queries["vec_id"].to_numpy()
    min_scores = queries["floor"].fill_null(NO_SCORE).to_numpy()
    scores, ids = tree.search(quantize_to_int64(queries), query_ids, min_scores, k)
    is_hit = scores != NO_SCORE
    row_indices, _ = np.nonzero(is_hit)
    columns = [
        queries["query"].take(row_indices),
        query_ids[row_indices],
        ids[is_hit],
        scores[is_hit],
    ]
    return pa.table(columns, schema=_HITS_SCHEMA)
