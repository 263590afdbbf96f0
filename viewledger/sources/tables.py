"""Versioned, file-based tables with atomic commits.

Overwriting files in place would lose data if a job failed midway and would break concurrent
readers. Instead, each write goes to a new `load=...` directory. Only after the write completes is
a numbered manifest published, listing the directories that make up the new table version.

A table supports one writer at a time. A job can call `reclaim` to delete loads that it wrote and
later replaced. Nothing else is deleted: `superseded` lists unused directories for external cleanup.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewledger.schemas import TEXT, struct
from viewledger.session import run_concurrently
from viewledger.sources.filesystem import HadoopDirectory
from viewledger.sources.formats import read_options, write_options

# A date or simple string that needs no escaping in a partition directory name.
PartitionValue = date | str | None

PREVIOUS_VERSIONS_TO_KEEP = 3

_VERSIONS_DIR = "_versions"
_LOAD_COLUMN = "load"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class VersionedDataset:
    """A directory of loads with a manifest that lists those in the current version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = HadoopDirectory(spark, path)
        self.path = self._folder.path
        self._seen_version = 0
        self._own_loads: set[str] = set()

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        # Streams write one manifest per batch, so list them once and then probe for newer versions.
        if not self._seen_version and (
            latest_manifest := self._folder.last_name(f"{_VERSIONS_DIR}/*.json")
        ):
            self._seen_version = int(latest_manifest.removesuffix(".json"))
        while self._folder.exists(_manifest_path(self._seen_version + 1)):
            self._seen_version += 1
        return self._seen_version

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been committed."""
        return self.version() > 0

    def folders(self) -> list[str]:
        """Return the current data directories: relative to `path`, or absolute if external."""
        return self._folders_of(self.version())

    def superseded(self) -> list[str]:
        """List data directories not in the current version, including those from failed writes.

        They are safe to delete when no job is writing or still reading an earlier version.
        """
        load_dirs = [name for name in self._folder.names() if _is_load_dir(name)]
        return [
            self._folder.resolve(name)
            for name in self._unused(load_dirs, set(self.folders()))
        ]

    def reclaim(self, spare_versions: int = PREVIOUS_VERSIONS_TO_KEEP) -> None:
        """Delete data written by this instance that no retained version references.

        The current version and `spare_versions` previous versions are retained for active readers.
        """
        latest_version = self.version()
        retained_versions = range(latest_version - spare_versions, latest_version + 1)
        referenced_dirs = {
            name for version in retained_versions for name in self._folders_of(version)
        }
        for name in self._unused(self._own_loads, referenced_dirs):
            self._folder.delete(name)
            self._own_loads.discard(name)

    def _folders_of(self, version: int) -> list[str]:
        return (
            json.loads(self._folder.read_text(_manifest_path(version)))
            if version > 0
            else []
        )

    def _unused(
        self, load_dirs: Collection[str], referenced_dirs: set[str]
    ) -> list[str]:
        """Return unreferenced loads, plus the unreferenced partitions of partially used loads."""
        partially_used = {
            name.split("/")[0] for name in referenced_dirs
        } - referenced_dirs
        dirs_per_load = (
            self._partitions(load) if load in partially_used else [load]
            for load in load_dirs
        )
        return [
            name
            for names in dirs_per_load
            for name in names
            if name not in referenced_dirs
        ]

    def _new_load(self) -> str:
        load_dir = f"{_LOAD_COLUMN}={self.version() + 1:08d}-{uuid4().hex[:12]}"
        self._own_loads.add(load_dir)
        return load_dir

    def _partitions(self, load_dir: str) -> list[str]:
        return [
            f"{load_dir}/{name}" for name in self._folder.names(load_dir) if "=" in name
        ]

    def _publish(self, data_dirs: Sequence[str]) -> None:
        """Write the next manifest. Raise FileExistsError if a concurrent writer committed first."""
        manifest = json.dumps(data_dirs, indent=1).encode()
        self._folder.create_file(_manifest_path(self._seen_version + 1), manifest)


class Table(VersionedDataset):
    """A Parquet, JSON Lines or CSV table with a declared schema.

    Each `partition_by` partition can be overwritten independently. `then_by` adds a second
    partition level for partition pruning on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        file_format: str = "parquet",
        then_by: str | None = None,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        self.file_format = file_format
        self._levels = [name for name in (partition_by, then_by) if name]

    def create(self, adopt: str | None = None) -> Table:
        """Create the table if it doesn't exist, either empty or from the external files at `adopt`.

        External files are read in place and never modified. Missing columns are read as null, and
        the files are treated as the null partition.
        """
        if self.exists():
            return self
        if adopt and not HadoopDirectory(self.spark, adopt).exists("."):
            raise FileNotFoundError(f"there is nothing to adopt at {adopt}")
        self._publish([HadoopDirectory(self.spark, adopt).path] if adopt else [])
        return self

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes don't affect the result."""
        return self._scan(self.folders(), self.schema, self.file_format)

    def partition_folders(self) -> list[str]:
        """Return the current directories with loads expanded into partitions, oldest load first."""
        dir_groups = (
            [name] if "/" in name else self._partitions(name) for name in self.folders()
        )
        return [name for names in dir_groups for name in names]

    def read_partitions(self, values: Collection[PartitionValue]) -> DataFrame:
        """Read the rows whose partition value is in `values`."""
        column = F.col(self.partition_by)
        predicate = column.isin([value for value in values if value is not None])
        return self.read().filter(
            predicate | column.isNull() if None in values else predicate
        )

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Collect the distinct partition values in `df`."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def read_lines(self, values: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read a JSON table's raw lines into a `value` column, optionally filtered by partition."""
        data_dirs = self.folders() if values is None else self._folders_with(values)
        return self._scan(data_dirs, struct(value=TEXT), "text")

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` without modifying existing files, and return the written rows."""
        return self._commit(df, kept=self.folders())

    def append_absent(self, df: DataFrame, key: str) -> DataFrame:
        """Idempotently append the rows of `df` whose `key` is not already in the table."""
        return self.append(df.join(self.read().select(key), key, "left_anti"))

    def replace(self, df: DataFrame, notes: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with `df` and return the written rows.

        `notes` names extra metadata columns for this write, such as the action applied to each row.
        They are included in the files and the result, but not in the table schema.
        """
        return self._commit(df, kept=[], notes=notes)

    def replace_partitions(
        self, values: Collection[PartitionValue], df: DataFrame
    ) -> DataFrame:
        """Overwrite the partitions in `values` with `df` and return the written rows.

        No other partition is read or written.
        """
        replaced_dirs = set(self._folders_with(values))
        retained_dirs = [
            name for name in self.partition_folders() if name not in replaced_dirs
        ]
        return self._commit(df, retained_dirs)

    def merge_loads(
        self, num_retained: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact all but the oldest `num_retained` directories into one load using `merge_fn`."""
        data_dirs = self.folders()
        df = self._scan(data_dirs[num_retained:], self.schema, self.file_format)
        self._commit(merge_fn(df), kept=data_dirs[:num_retained])

    def replace_matching(self, keys_df: DataFrame, df: DataFrame) -> DataFrame:
        """Replace the rows matching `keys_df` with `df` and return the rewritten partitions.

        `keys_df` must include the partition column. Only the partitions it contains are rewritten.
        """
        if not self.folders():
            return self.replace(df)
        values = self.partitions_of(keys_df)
        unmatched_df = self.read_partitions(values).join(
            keys_df, keys_df.columns, "left_anti"
        )
        return self.replace_partitions(
            values, unmatched_df.unionByName(df.select(*self.schema.names))
        )

    def _folders_with(self, values: Collection[PartitionValue]) -> list[str]:
        target_values = {
            _NULL_PARTITION if value is None else str(value) for value in values
        }
        return [
            name
            for name in self.partition_folders()
            if _parse_partition_value(name) in target_values
        ]

    def _commit(
        self, df: DataFrame, kept: Sequence[str], notes: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as a new load and commit it along with the existing directories in `kept`."""
        load_dir = self._new_load()
        schema = struct(
            self.schema, **{name: df.schema[name].dataType for name in notes}
        )
        writer = df.selectExpr(*schema.names).write.options(
            **write_options(self.file_format)
        )
        writer.save(
            self._folder.resolve(load_dir), self.file_format, partitionBy=self._levels
        )
        self._publish([*kept, load_dir])
        return self._scan([load_dir], schema, self.file_format)

    def _scan(
        self, data_dirs: Sequence[str], schema: StructType, file_format: str
    ) -> DataFrame:
        if not data_dirs:
            return self.spark.createDataFrame([], schema).limit(0)
        options = read_options(file_format)
        read_files = partial(
            self.spark.read.load, format=file_format, schema=schema, **options
        )
        dfs = [read_files(name) for name in data_dirs if not _is_load_dir(name)]
        if managed_paths := [
            self._folder.resolve(name) for name in data_dirs if _is_load_dir(name)
        ]:
            dfs.append(read_files(managed_paths, basePath=self.path))
        return reduce(DataFrame.union, (df.selectExpr(*schema.names) for df in dfs))


class TableSet(VersionedDataset):
    """Parquet tables that are overwritten in a single atomic commit to keep them consistent."""

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write all `tables`, commit them atomically and return the written tables by name."""
        load_dir = self._new_load()
        paths = {name: self._folder.resolve(f"{load_dir}/{name}") for name in tables}
        writes = [partial(df.write.parquet, paths[name]) for name, df in tables.items()]
        run_concurrently(self.spark, *writes)
        self._publish([load_dir])
        return {
            name: self.spark.read.schema(df.schema).parquet(paths[name])
            for name, df in tables.items()
        }

    def read(self) -> dict[str, DataFrame]:
        """Read the current tables, keyed by name."""
        return {
            name: self.spark.read.parquet(self._folder.resolve(f"{load_dir}/{name}"))
            for load_dir in self.folders()
            for name in self._folder.names(load_dir)
        }


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the unpartitioned versioned table at `path`, falling back to plain Parquet files."""
    table = Table(spark, path, schema)
    return table.read() if table.exists() else spark.read.schema(schema).parquet(path)


def _is_load_dir(name: str) -> bool:
    return name.startswith(f"{_LOAD_COLUMN}=")


def _parse_partition_value(name: str) -> str:
    return name.rpartition("=")[2] if _is_load_dir(name) else _NULL_PARTITION


def _manifest_path(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:08d}.json"
