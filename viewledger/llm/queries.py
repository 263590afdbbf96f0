"""Queries that run each operator on a full table, as `(spark, data_dir) -> DataFrame` functions.

The data directory contains `documents.parquet` and `embeddings.parquet`. Large outputs, such as
token ids and cleaned texts, are reported as digests so that runs are cheap to compare.
`tokenizer_dir` defaults to the directory set in `TOKENIZER_DIR`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm import (
    byte_bpe,
    embedding_dedup,
    jaccard_join,
    language_id,
    packing,
    pii,
    sharding,
    substring_dedup,
    token_store,
    vector_search,
)
from viewledger.llm.pii_examples import generate_synthetic_examples
from viewledger.llm.tokenizing import ID_TYPE, vocabulary_file
from viewledger.sources.inputs import input_path
from viewledger.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_PIECES = "byte_bpe_multi_50k.tiktoken"

SHARDS = 8
PACKED_END_ID = 0
STORED_END_ID = 2
QUERY_ID_STEP = 100


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table."""
    return spark.read.parquet(input_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `embeddings` table."""
    return spark.read.parquet(input_path(data_dir, "embeddings"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label (cosine >= 0.98)."""
    return embedding_dedup.near_duplicates(read_embeddings(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches among all vectors for each vector whose id is divisible by 100."""
    vectors = read_embeddings(spark, data_dir)
    return vector_search.top_k(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    documents = read_documents(spark, data_dir)
    predictions = language_id.identify(
        documents, train_language_model(documents, tokenizer_dir)
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def train_language_model(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> language_id.LanguageModel:
    """Train a language ID model on the two thirds of the documents that aren't held out."""
    vocabulary = vocabulary_file(MULTILINGUAL_PIECES, tokenizer_dir)
    return language_id.train(documents.filter(~_is_held_out()), vocabulary)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles, Jaccard >= 0.75)."""
    return jaccard_join.near_duplicate_groups(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    deduped_df = substring_dedup.remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    single_spaced = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = F.sha2(F.trim(single_spaced), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its regex matches."""

    def serialize_spans(column: str) -> Column:
        entries = F.transform(
            column, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda span: span.kind == kind)).cast(
            "long"
        )

    pii_df = pii.find(
        read_documents(spark, data_dir), pii.train(generate_synthetic_examples(spark))
    )
    return pii_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in pii.PATTERN_KINDS),
        F.sha2(serialize_spans("pattern_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard with nine.

    Assignment depends only on the id. Eight shards fill two regions, so the ninth starts a new
    region and rows move only to that shard. `size` is the text's byte length (0 if null) plus 1.
    """
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    metadata_df = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(metadata_df, sharding.even_layout(SHARDS))
    scaled_out_shard = sharding.shard_for_key(
        F.col("doc_id"), sharding.even_layout(SHARDS + 1)
    )
    return sharded_df.withColumn("grown_shard", scaled_out_shard)


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position after packing into sequences of 2,048 tokens."""
    return packing.pack(
        token_pieces(read_documents(spark, data_dir), tokenizer_dir).drop("ids")
    )


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split `documents` into pieces for packing, each with its token `ids` and their checksum."""
    tokenizer = vocabulary_file(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_and_chunk(documents, tokenizer, PACKED_END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded bytes."""
    tokenizer = vocabulary_file(BYTE_TOKENIZER, tokenizer_dir)
    return byte_bpe.round_trip(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.crc32("offsets").alias("offsets_crc32"),
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, read it back, and return one row per document."""
    output = output or new_scratch_path(spark, "token-store")
    tokenizer = vocabulary_file(WORD_TOKENIZER, tokenizer_dir)
    token_store.write_store(
        read_documents(spark, data_dir), output, tokenizer, STORED_END_ID
    )
    stored_df = token_store.read_store(spark, output)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    """Flag a third of the ids as held out, by checksum. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
