"""Input tables, each stored as `<name>.parquet` (a file or directory) in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from viewledger import schemas

INPUT_SCHEMAS = {
    "extract_runs": schemas.EXTRACT_RUNS,
    "api_responses": schemas.API_RESPONSES,
    "extract_files": schemas.EXTRACT_FILES,
    "video_records": schemas.VIDEO_RECORDS,
    "staging_videos": schemas.STAGING_VIDEOS,
    "core_videos": schemas.CORE_VIDEOS,
    "title_rules": schemas.TITLE_RULES,
    "check_rules": schemas.CHECK_RULES,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes files regardless of age.

    By default, Spark skips files more than a week older than the newest file.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream an input table's files with a soft limit of `batch_bytes` per micro-batch."""
    # The streaming source rejects a single file path but accepts a glob that matches it. It also
    # accepts a glob with no matches, so open the table first to fail fast if it is missing.
    input_df = read_input(spark, data_dir, table_name)
    reader = (
        file_stream_reader(spark)
        .schema(input_df.schema)
        .option("maxBytesPerTrigger", batch_bytes)
    )
    return reader.parquet(input_path(data_dir, f"{{{table_name}}}"))
