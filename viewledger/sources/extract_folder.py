"""Read a landing directory of extract files as a DataFrame with one row per file.

Each extract is a single, non-splittable JSON value, so parallelism depends on the number of files.
The file ID is a hash of the path and modification time, so a rewritten file is treated as new.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.times import timestamp
from viewledger.sources.inputs import file_stream_reader
from viewledger.sources.listing import list_files


def read_extract_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all files under `path`, including empty ones, as `EXTRACT_FILES` rows."""
    text_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    # Spark's readers return no rows for empty files, but those files must still be reported.
    empty_files_df = list_files(spark, path).filter(F.col("length") == 0)
    metadata_df = empty_files_df.select(
        *_file_metadata_columns(F.col("path"), F.col("modified_millis"))
    )
    return _to_extract_files(text_df).unionByName(
        metadata_df.withColumn("content", F.lit(""))
    )


def stream_extract_folder(
    spark: SparkSession, path: str, max_files_per_trigger: int = 100_000
) -> DataFrame:
    """Stream files from `path` as they arrive, oldest first. Empty files are skipped."""
    reader = file_stream_reader(spark).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return _to_extract_files(
        reader.text(path, wholetext=True, recursiveFileLookup=True)
    )


def _to_extract_files(text_df: DataFrame) -> DataFrame:
    uri = F.col("_metadata.file_path")
    modified_at = F.col("_metadata.file_modification_time")
    metadata_columns = _file_metadata_columns(
        _decode_uri_path(uri), F.unix_millis(modified_at)
    )
    return text_df.select(*metadata_columns, F.col("value").alias("content"))


def _file_metadata_columns(path: Column, modified_millis: Column) -> list[Column]:
    modified_at = (
        timestamp(datetime(1970, 1, 1))
        + F.lit(timedelta(milliseconds=1)) * modified_millis
    )
    return [
        F.xxhash64(path, modified_millis).alias("file_id"),
        F.substring_index(path, "/", -1).alias("file_name"),
        modified_at.alias("modified_at"),
    ]


def _decode_uri_path(uri: Column) -> Column:
    """Percent-decode the path of a URI, preserving literal plus signs."""
    encoded_path = F.parse_url(uri, F.lit("PATH"))
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
