"""Exact near-duplicate detection among embeddings, by tiled comparison in PCA order.

Identical vectors are first deduplicated into one weighted point. The first principal axis is then
partitioned into slabs one link radius wide, so matches only occur in the same or adjacent slabs.
Oversized slabs are split into blocks. Each task compares two blocks (see `cosine_tiles`) and returns
only each point's link count and local component, so pairs are counted but never emitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.cosine_tiles import (
    RotatedVectors,
    link_radius,
    merge_groups,
    unit_vectors,
)
from viewledger.llm.vectors import is_finite, to_matrix
from viewledger.operators.graphs import find_connected_components
from viewledger.operators.skew import broadcast_if_small, find_hot_keys, lookup_join
from viewledger.sources.scratch import checkpointed
from viewledger.sources.shipping import distribute_package

THRESHOLD = 0.98

# Vector elements per block: 32,768 vectors of 64 dimensions, or 2,048 of 1,024.
BLOCK_VALUES = 1 << 21

# Caps the size of the broadcast basis. Longer vectors are compared unrotated, with the same result.
MAX_BASIS_DIMENSIONS = 2048

_SLAB_KEYS = ["label", "dimensions", "slab"]


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Link rows with the same `label` and an `embedding` cosine similarity of at least `threshold`.

    Returns each row's `vec_id`, `n_links` (number of other rows linked directly), `component_id`
    (minimum id in its connected component) and `kept` (whether that id is its own). Other columns
    are ignored.

    A row has no links if its id or label is null, or its vector is null, empty, zero or contains a
    null or non-finite element. A row with a null id has a null component and is kept. Vectors of
    different lengths never link. Duplicate rows link to each other, and rows with the same id
    belong to the same component.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must lie between -1 and 1")
    distribute_package(embeddings.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    is_comparable = (
        is_finite(vector) & F.exists(vector, lambda x: x != 0) & F.isnotnull("label")
    )
    content_hash = F.struct(F.xxhash64("label", vector), F.xxhash64(vector, "label"))
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        "label",
        "embedding",
        F.size("embedding").alias("dimensions"),
        F.when(is_comparable & F.isnotnull("vec_id"), content_hash).alias("content"),
    )
    valid_rows = rows.filter(F.isnotnull("content"))
    bases = embeddings.sparkSession.sparkContext.broadcast(principal_axes(valid_rows))
    points = _points(valid_rows, bases, link_radius(threshold))

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        basis = bases.value.get(block_pair["dimensions"][0].as_py())
        return _compare_blocks(block_pair.sort_by("vec_id"), basis, threshold)

    block_pairs = _replicate_to_block_pairs(points, block_values).groupBy("meeting")
    matches = checkpointed(
        block_pairs.applyInArrow(
            compare_block_pair, "point long, links long, root long"
        )
    )

    link_counts = matches.groupBy("point").agg(F.sum("links").alias("links"))
    totals = points.join(link_counts, "point", "left").select(
        "content",
        F.col("vec_id").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    keys = rows.select("vec_id", "content")
    members = checkpointed(
        lookup_join(keys, totals, find_hot_keys(keys, ["content"]), "vec_id")
    )
    similarity_edges = matches.join(points, "point").select("vec_id", "root")
    edges = similarity_edges.union(members.select("vec_id", "root")).toDF(
        "node", "other"
    )
    roots = find_connected_components(edges).toDF("vec_id", "least")
    return members.join(roots, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("least", "vec_id").alias("component_id"),
        F.isnull("least").alias("kept"),
    )


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Compute the principal axes of the normalized vectors with the most common `dimensions`.

    The second moments aren't centered, since only a pure rotation preserves cosine similarity.
    """
    most_common = (
        vectors.groupBy("dimensions")
        .count()
        .orderBy(F.desc("count"), "dimensions")
        .first()
    )
    if not most_common or most_common.dimensions > MAX_BASIS_DIMENSIONS:
        return {}
    dim = most_common.dimensions

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            normalized = unit_vectors(to_matrix(batch["embedding"]).astype(np.float64))
            moments += normalized.T @ normalized
        cells = np.flatnonzero(np.tril(moments))
        yield pa.record_batch({"cell": cells, "moment": moments.ravel()[cells]})

    embeddings = vectors.filter(F.col("dimensions") == dim).select("embedding")
    partial_moments = embeddings.mapInArrow(compute_moments, "cell long, moment double")
    total_moments = (
        partial_moments.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    )
    lower_triangle = np.zeros(dim * dim)
    lower_triangle[total_moments["cell"].to_numpy()] = total_moments[
        "moment"
    ].to_numpy()
    return {
        dim: np.linalg.eigh(lower_triangle.reshape(dim, dim))
        .eigenvectors[:, ::-1]
        .copy()
    }


def _points(valid_rows: DataFrame, bases: Broadcast, slab_width: float) -> DataFrame:
    """Deduplicate labeled vectors to one `point` each, with its `copies`, minimum id and `slab`."""

    def assign_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in pc.unique(batch["dimensions"]).to_pylist():
                dim_batch = batch.filter(pc.equal(batch["dimensions"], dim))
                normalized = unit_vectors(
                    to_matrix(dim_batch["embedding"]).astype(np.float64)
                )
                basis = bases.value.get(dim)
                projections = (
                    normalized[:, 0] if basis is None else normalized @ basis[:, 0]
                )
                yield dim_batch.append_column(
                    "slab", pa.array(projections // slab_width, pa.int64())
                )

    distinct_vectors = valid_rows.groupBy(
        "content", "label", "dimensions", "embedding"
    ).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    schema = distinct_vectors.withColumn("slab", F.lit(0).cast("long")).schema
    with_slabs = distinct_vectors.mapInArrow(assign_slabs, schema)
    return checkpointed(with_slabs.withColumn("point", F.monotonically_increasing_id()))


def _replicate_to_block_pairs(points: DataFrame, block_values: int) -> DataFrame:
    """Replicate each point to every pair (`meeting`) of its block and a same- or adjacent-slab one."""
    num_parts = F.ceil(F.sum("dimensions") / block_values).alias("parts")
    slabs = (
        points.groupBy(*_SLAB_KEYS)
        .agg(num_parts)
        .withColumn("size", F.struct("slab", "parts"))
    )
    exploded_slabs = slabs.withColumn(
        "slab", F.explode(F.sequence(F.col("slab") - 1, F.col("slab") + 1))
    )
    parts_by_slab = F.map_from_entries(F.collect_list("size")).alias("parts_of")
    neighbor_slabs = checkpointed(
        exploded_slabs.groupBy(*_SLAB_KEYS).agg(parts_by_slab)
    )

    def list_blocks(slab: Column) -> Column:
        part_ids = F.sequence(F.lit(0), F.col("parts_of")[slab] - 1)
        return F.transform(
            part_ids, lambda part: F.struct(slab.alias("slab"), part.alias("part"))
        )

    part = F.pmod(F.xxhash64("content"), F.col("parts_of")[F.col("slab")])
    block = F.struct("slab", part.alias("part"))
    neighbor_blocks = F.explode(
        F.flatten(F.transform(F.map_keys("parts_of"), list_blocks))
    )
    replicated = points.join(broadcast_if_small(neighbor_slabs), _SLAB_KEYS).withColumn(
        "partner", neighbor_blocks
    )
    block_pair = F.least(block, "partner").alias("first"), F.greatest(
        block, "partner"
    ).alias("second")
    return replicated.select(
        F.struct("label", "dimensions", *block_pair).alias("meeting"),
        (block == F.col("partner")).alias("alone"),
        (block <= F.col("partner")).alias("is_left"),
        *("point", "vec_id", "copies", "dimensions", "embedding"),
    )


def _compare_blocks(
    block_pair: pa.Table, basis: np.ndarray | None, threshold: float
) -> pa.Table:
    """Return each linked point, its `copies`-weighted link count and its local component's min id."""
    vectors = RotatedVectors(
        to_matrix(block_pair["embedding"]).astype(np.float64), basis
    )
    is_left = block_pair["is_left"].to_numpy()
    copies = block_pair["copies"].to_numpy()
    right = None if block_pair["alone"][0].as_py() else np.flatnonzero(~is_left)
    link_counts = np.zeros(len(block_pair), np.int64)
    roots = np.arange(len(block_pair))
    for rows, columns, is_match in vectors.links(
        np.flatnonzero(is_left), right, threshold
    ):
        link_counts[rows] += is_match @ copies[columns]
        link_counts[columns] += copies[rows] @ is_match
        row_indices, column_indices = np.nonzero(
            is_match & (roots[rows][:, None] != roots[columns])
        )
        merge_groups(roots, rows[row_indices], columns[column_indices])
    result = {
        "point": block_pair["point"],
        "links": link_counts,
        "root": block_pair["vec_id"].take(roots),
    }
    return pa.table(result).filter(link_counts > 0)
