"""Pipeline that cleans raw documents and packs them into training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>

Each stage consumes the full output of the previous one. All but the last preserve the document
schema, recomputing `n_chars` whenever they modify the text.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm import (
    jaccard_join,
    language_id,
    packing,
    pii,
    queries,
    substring_dedup,
)
from viewledger.llm.frames import other_columns, scratch_table
from viewledger.llm.pii_examples import generate_synthetic_examples
from viewledger.session import build_session

# Keep a document if one language is at least twice as probable as all others combined.
MIN_LANGUAGE_SCORE = 2 / 3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with null text, no letters or a low language confidence score.

    The model is trained on the documents' own labels; if there are none, nothing is dropped.
    """
    model = queries.train_language_model(docs)
    if not model.languages:
        return docs
    passthrough = F.struct(*other_columns(docs, ["text"])).alias("rest")
    scored_df = language_id.identify(docs.select(passthrough, "text"), model)
    filtered_df = scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return filtered_df.select("rest.*", "text").select(*other_columns(docs, []))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each exact or near-duplicate group, plus rows with a null ID."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that occur in earlier documents, and drop any document this empties."""
    passthrough = F.struct(*other_columns(docs, ["text"])).alias("rest")
    deduped_df = substring_dedup.remove_duplicate_substrings(
        docs.select(passthrough, "doc_id", "text")
    )
    filtered_df = deduped_df.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    return _select_original_columns(docs, filtered_df.select("rest.*", "text"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped, and null text stays null."""
    return _select_original_columns(
        docs, pii.redact(docs, pii.train(generate_synthetic_examples(spark)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token `ids` and its position in a 2,048-token sequence.

    Null text is treated as empty. Use `packing.assemble_sequences` to get one row per sequence.
    """
    return packing.pack(queries.token_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks.

    Intermediate results are materialized as Parquet in the shared directory, so executor loss
    only recomputes part of one stage. Each table is deleted once the next one is complete.
    """
    docs = queries.read_documents(spark, sf_dir)
    *cleaning_stages, (_, packing_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for name, stage in cleaning_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    scratch_table(stage(spark, docs, sf_dir), name)
                )
        # Packing checkpoints its chunks, so its result no longer depends on the last table.
        return packing_stage(spark, docs, sf_dir)


def _select_original_columns(
    original_df: DataFrame, transformed_df: DataFrame
) -> DataFrame:
    """Recompute `n_chars` on `transformed_df` and select the columns of `original_df`, in order."""
    with_length_df = transformed_df.withColumn("n_chars", F.length("text").cast("long"))
    return with_length_df.select(*other_columns(original_df, []))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Cleans documents and packs them for training."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
