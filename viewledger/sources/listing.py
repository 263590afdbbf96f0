"""Distributed recursive file listing that avoids collecting paths on the driver."""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from viewledger.schemas import BIGINT, BOOLEAN, TEXT, struct
from viewledger.sources.filesystem import HadoopDirectory, resolve_arrow_path
from viewledger.sources.scratch import checkpointed
from viewledger.sources.shipping import distribute_package

_ENTRY_SCHEMA = struct(
    path=TEXT, is_file=BOOLEAN, length=BIGINT, modified_millis=BIGINT
)
_ENTRIES_PER_BATCH = 10_000


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Eagerly list the full `path`, `length` and `modified_millis` of each file, even if empty.

    The last segment of `path` may be a glob such as `*.json`. Directories at each depth are
    distributed across tasks. Entries that Spark treats as hidden or in progress are excluded.
    """
    distribute_package(spark)
    parent, _, pattern = HadoopDirectory(spark, path).path.rpartition("/")
    root_df = spark.range(1, numPartitions=1).select(F.lit(parent).alias("path"))
    entries_df = level_df = _list_entries(root_df, pattern)
    while dir_count := (dirs_df := level_df.where(~F.col("is_file"))).count():
        level_df = _list_entries(
            dirs_df.repartition(min(dir_count, spark.sparkContext.defaultParallelism))
        )
        entries_df = entries_df.union(level_df)
    return entries_df.where("is_file").drop("is_file")


def _list_entries(dirs_df: DataFrame, pattern: str = "[!._]*") -> DataFrame:
    arrow_schema = to_arrow_schema(_ENTRY_SCHEMA)

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        entries = (entry for path in paths for entry in _list_folder(path, pattern))
        for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.record_batch(list(zip(*entry_batch)), schema=arrow_schema)

    return checkpointed(
        dirs_df.select("path").mapInArrow(list_directories, _ENTRY_SCHEMA)
    )


def _list_folder(path: str, pattern: str) -> Iterator[tuple]:
    fs, dir_path = resolve_arrow_path(f"{path}/")
    for entry in fs.get_file_info(FileSelector(dir_path)):
        if fnmatchcase(name := entry.base_name, pattern) and not name.endswith(
            "._COPYING_"
        ):
            yield f"{path}/{name}", entry.is_file, entry.size, (
                entry.mtime_ns or 0
            ) // 1_000_000
