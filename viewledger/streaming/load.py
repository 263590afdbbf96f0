"""Streaming ingestion of extract files into the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewledger.functions.times import timestamp, utc_now
from viewledger.jobs.core import extend_core, rebuild_core
from viewledger.jobs.staging import load_files
from viewledger.operators.merge import keys_only_in
from viewledger.schemas import EXTRACT_FILES, TEXT, struct
from viewledger.sources.inputs import file_stream_reader
from viewledger.sources.tables import Table
from viewledger.sources.warehouse import Warehouse
from viewledger.streaming.runner import start_stream


def start_loading(
    files: DataFrame,
    warehouse: Warehouse,
    checkpoint_location: str,
    now: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that loads each micro-batch of `files` into staging and updates core.

    The query is stateless. It deduplicates against staging, which retains every video, whereas a
    watermark would let duplicates through once state expired. A replayed batch therefore adds no
    rows, but still updates core. If `now` is omitted, each batch uses the current time.
    """
    warehouse.create()

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        extend_core(warehouse, load_files(batch_df, warehouse), now or utc_now())
        warehouse.core.reclaim()

    return start_stream(files, load_batch, checkpoint_location, interval)


def load_backlog(
    files: DataFrame, warehouse: Warehouse, now: datetime, num_batches: int = 3
) -> None:
    """Backfill the warehouse from a table of extract files in `num_batches` batches, oldest first.

    New files are appended to the landing table in a single write, partitioned by batch. The
    partitions are streamed sequentially because a file stream would not preserve their order.
    Checkpoints are stored next to the landing table, so a restart does not reparse completed
    files. If there are no files at all, core is still rebuilt from staging.
    """
    spark = files.sparkSession
    backlog_dir = f"{warehouse.location}/backlog"
    landing = Table(
        spark, f"{backlog_dir}/landing", struct(EXTRACT_FILES, batch=TEXT), "batch"
    )
    if landing.exists():
        files = files.join(
            keys_only_in(files, landing.read(), "file_id"), "file_id", "left_semi"
        )
    percentiles = [(index + 1) / num_batches for index in range(num_batches)]
    if cutoffs := files.agg(F.percentile_approx("modified_at", percentiles)).first()[0]:
        batch_index = sum(
            (F.col("modified_at") > timestamp(cutoff)).cast("int") for cutoff in cutoffs
        )
        landing.append(
            files.withColumn("batch", F.format_string("no%06d", batch_index))
        )
    elif not landing.exists():
        rebuild_core(warehouse.create(), now)
    for partition in landing.partition_folders():
        stream_df = (
            file_stream_reader(spark)
            .schema(EXTRACT_FILES)
            .parquet(f"{landing.path}/{partition}")
        )
        start_loading(
            stream_df, warehouse, f"{backlog_dir}/progress/{partition}", now
        ).awaitTermination()
