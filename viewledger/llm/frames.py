"""Helpers for applying vectorized functions to DataFrames and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.llm.arrays import lengths_to_bounds, row_slices
from viewledger.sources.filesystem import HadoopDirectory
from viewledger.sources.scratch import new_scratch_path
from viewledger.sources.shipping import distribute_package

# Input bytes per call, limited because vectorized code needs many times its input size in memory.
SLICE_BYTES = 2 << 20


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def other_columns(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of `df` except those in `names`, matched case-insensitively."""
    excluded_names = {name.lower() for name in names}
    remaining_names = [
        name for name in df.columns if name.lower() not in excluded_names
    ]
    return [F.col(f"`{name.replace('`', '``')}`") for name in remaining_names]


def byte_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or binary array into contiguous row slices of about `SLICE_BYTES` each."""
    return row_slices(
        lengths_to_bounds(pc.binary_length(values).fill_null(0).to_numpy()), SLICE_BYTES
    )


def with_computed_columns(
    df: DataFrame, input_col: Column, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to slices of a string or binary column.

    Only `input_col` leaves the JVM. Added columns replace any of the same name.
    """
    distribute_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in byte_slices(values):
                yield pa.record_batch(
                    [*func(values[row_slice])], schema=arrow_schema
                ).to_struct_array()

    # As the output of a generator, the struct is computed once even if a filter reads it too.
    return df.select(
        *other_columns(df, output_schema.names),
        F.inline(F.array(compute_columns(input_col))),
    )


@contextmanager
def scratch_table(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `df` as a temporary Parquet table in the shared directory, deleting it on exit.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    try:
        df.write.parquet(path)
        release_shuffles(spark)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        HadoopDirectory(spark, path).delete(".")


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so Spark can delete the shuffle files of finished steps.

    Spark's cleaner waits for their plans to be garbage-collected, by default for up to 30 minutes.
    """
    spark.sparkContext._jvm.System.gc()
