"""Helper for starting streaming queries with a `foreachBatch` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# The state partition count is fixed on first start, when a cluster may still have very few cores.
MIN_CLUSTER_STATE_PARTITIONS = 200


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint_location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from the offsets and state in `checkpoint_location`.

    With a trigger `interval` such as "1 minute", the query runs indefinitely; otherwise it stops
    after processing all available data. `write_batch` receives the new or updated rows of each
    micro-batch, and may receive the last batch again after a restart.

    These queries never evict keys, so state is stored in RocksDB rather than on the executor heap.
    There is one state partition per core, with at least `MIN_CLUSTER_STATE_PARTITIONS` on a
    cluster. Explicit session configuration overrides both defaults.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    min_partitions = (
        1
        if spark.sparkContext.master.startswith("local")
        else MIN_CLUSTER_STATE_PARTITIONS
    )
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.shuffle.partitions": str(
            max(spark.sparkContext.defaultParallelism, min_partitions)
        ),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    # The query copies the session configuration on start, so the defaults can be unset afterwards.
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
