"""Word embeddings from channel usage, computed by distributed correspondence analysis in Spark.

If a channel has a word in `m` titles, let `B = m / sqrt(channel's total * word's total)`.
Embeddings are the leading eigenvectors of `B'B` after centring and noise correction. That matrix
is never materialised. Subspace iteration only multiplies by `B` and its transpose, using joins,
and only the inner products of the few basis vectors are collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.json_text import nested_literal
from viewledger.operators.skew import HotKeys, find_hot_keys, lookup_join
from viewledger.sources.scratch import checkpointed

# Words used by fewer channels are channel-specific names or phrasing, not recurring topics.
MIN_CHANNELS = 3

_ITERATIONS = 4
_OVERSAMPLING_DIMENSIONS = 8


def embed_words(usage: DataFrame, dimensions: int) -> DataFrame:
    """Return an embedding (`position`) for each `word` whose usage varies more than by chance.

    `usage` has a `count` for each `channel_handle` and `word`.
    """
    hot_words, hot_channels = (
        find_hot_keys(usage, [key]) for key in ("word", "channel_handle")
    )
    entries = checkpointed(_build_matrix_entries(usage, hot_words, hot_channels))
    total_count, num_channels = entries.agg(
        F.sum("count"), F.count_distinct(F.struct("channel_handle"))
    ).first()
    if not total_count:
        return entries.select("word", F.array().cast("array<double>").alias("position"))

    # Scale so that a randomly distributed word has a variance of about 1.
    scale = total_count / num_channels
    vector_size = dimensions + _OVERSAMPLING_DIMENSIONS
    share = F.sum("count") / total_count
    variance = scale * (F.sum(F.col("weight") ** 2) - share)
    seeds = F.sequence(F.lit(1), F.lit(vector_size))
    words = checkpointed(
        entries.groupBy("word")
        .agg(F.sqrt(share).alias("root_share"), variance.alias("variance"))
        .withColumn(
            "vector",
            F.transform(seeds, lambda seed: F.xxhash64("word", seed) / 2.0**63),
        )
    )
    for _ in range(_ITERATIONS):
        channel_vectors = _sparse_multiply(
            entries, words, hot_words, "channel_handle", vector_size
        )
        word_products = _sparse_multiply(
            entries, channel_vectors, hot_channels, "word", vector_size
        )
        transformed = checkpointed(_with_matrix_product(words, word_products, scale))
        words = transformed.withColumn(
            "vector",
            _multiply_by_matrix("image", _whitening_matrix(transformed, "image")),
        )

    # Rayleigh-Ritz: eigenvectors within the final subspace, scaled by sqrt(eigenvalue).
    basis = _whitening_matrix(transformed, "vector")
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ _sum_outer_products(transformed, "vector", "image") @ basis
    )
    projection = (
        basis
        @ eigenvectors[:, -dimensions:]
        * np.sqrt(np.maximum(eigenvalues[-dimensions:], 0))
    )
    significant_words = transformed.filter(
        F.col("variance") > 1 + 2 * np.sqrt(2 / num_channels)
    )
    return significant_words.select(
        "word", _multiply_by_matrix("vector", projection).alias("position")
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two array columns."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _build_matrix_entries(
    usage: DataFrame, hot_words: HotKeys, hot_channels: HotKeys
) -> DataFrame:
    """Return the entries of `B`, as `weight`, for words in at least `MIN_CHANNELS` channels."""
    word_totals = usage.groupBy("word").agg(
        F.sum("count").alias("of_word"), F.count("*").alias("users")
    )
    recurring = lookup_join(usage, word_totals, hot_words, "channel_handle").filter(
        F.col("users") >= MIN_CHANNELS
    )
    channel_totals = recurring.groupBy("channel_handle").agg(
        F.sum("count").alias("of_channel")
    )
    weight = F.col("count") / F.sqrt("of_word") / F.sqrt("of_channel")
    return lookup_join(recurring, channel_totals, hot_channels, "word").select(
        "channel_handle", "word", "count", weight.alias("weight")
    )


def _sparse_multiply(
    entries: DataFrame,
    vectors: DataFrame,
    hot_keys: HotKeys,
    group_key: str,
    vector_size: int,
) -> DataFrame:
    """Join the matrix entries to `vectors` and return the weighted vector sum per `group_key`."""
    joined = lookup_join(
        entries, vectors.select(*hot_keys.columns, "vector"), hot_keys, group_key
    )
    sums = ", ".join(f"sum(weight * vector[{index}])" for index in range(vector_size))
    return joined.groupBy(group_key).agg(F.expr(f"array({sums})").alias("vector"))


def _with_matrix_product(
    words: DataFrame, products: DataFrame, scale: float
) -> DataFrame:
    """Add `image`: `B'B` times `vector`, centred on the marginals, scaled and noise-corrected."""
    with_margin = words.withColumn("margin", F.array("root_share"))
    [marginals] = _sum_outer_products(with_margin, "margin", "vector").tolist()
    marginal_projection = nested_literal(marginals, "array<double>")
    noise = F.least("variance", F.lit(1.0))

    def adjust_component(value: Column, index: Column) -> Column:
        centred = value - F.col("root_share") * marginal_projection[index]
        return scale * centred - noise * F.col("vector")[index]

    joined = words.join(products.withColumnRenamed("vector", "product"), "word")
    return joined.withColumn("image", F.transform("product", adjust_component)).drop(
        "product"
    )


def _sum_outer_products(words: DataFrame, left: str, right: str) -> np.ndarray:
    """Sum the outer product of two array columns over all words."""
    rows = words.select(F.posexplode(left).alias("row", "factor"), right)
    entries = rows.select("row", "factor", F.posexplode(right).alias("column", "value"))
    sums = sorted(
        entries.groupBy("row", "column").agg(F.sum(F.expr("factor * value"))).collect()
    )
    return np.array([value for _, _, value in sums]).reshape(sums[-1].row + 1, -1)


def _whitening_matrix(words: DataFrame, vector_column: str) -> np.ndarray:
    """Return the matrix that orthonormalises the components, zeroing linearly dependent ones."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        _sum_outer_products(words, vector_column, vector_column)
    )
    return eigenvectors / np.sqrt(
        np.where(eigenvalues > eigenvalues.max() * 1e-10, eigenvalues, np.inf)
    )


def _multiply_by_matrix(vector_column: str, matrix: np.ndarray) -> Column:
    matrix_columns = nested_literal(matrix.T.tolist(), "array<array<double>>")
    return F.transform(matrix_columns, lambda column: dot(vector_column, column))
