"""Store token ids in binary files that can be memory-mapped for training.

A store is a directory with a Parquet table `manifest` and two files per manifest row:

- `shards/<name>.ids`: the raw token ids of consecutive documents, as little-endian unsigned
  integers of `id_bytes` bytes each, with no metadata.
- `shards/<name>.index`: a file signature and two Elias-Fano sequences. The first holds each
  document's start offset and the final end offset; the second, each `doc_id` minus `first_doc_id`.

Each task attempt writes to unique file names. The manifest is written last and lists only files
from successful attempts, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewledger.llm.arrays import lengths_to_bounds, row_slices, to_binary
from viewledger.llm.elias_fano import EliasFano
from viewledger.llm.frames import SLICE_BYTES, byte_slices, valid_text
from viewledger.llm.lots import SaltedRows
from viewledger.llm.tokenizing import ID_TYPE, TextEncoder
from viewledger.operators.ordering import sum_preceding
from viewledger.sources.filesystem import HadoopDirectory, resolve_arrow_path
from viewledger.sources.shipping import distribute_package

SHARD_TOKENS = 1 << 27

_SIGNATURE = b"TOKIDX01"
_DOCUMENTS_PER_READ = 8192
_SHARD_SCHEMA = (
    "name string, id_bytes long, n_documents long, n_tokens long, first_doc_id long,"
    " last_doc_id long, task long, number long"
)


def write_store(
    documents: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write each text's untruncated token ids, followed by `end_id`, in `doc_id` order.

    Null or empty text is stored as just `end_id`. Rows with duplicate ids are all written, ordered
    by salt so that a skewed id spans multiple tasks. Null ids sort last. Empty input produces an
    empty store, and other columns are ignored. A shard is closed once it reaches `shard_tokens`.
    `store_dir` must not already contain a store, and must be accessible through Arrow's file
    systems from every executor.
    """
    spark = documents.sparkSession
    target = HadoopDirectory(spark, store_dir)
    if target.exists("manifest"):
        raise FileExistsError(f"{store_dir} holds a token store already")
    encoder = TextEncoder(tokenizer_file)
    max_token_id = max(end_id, *encoder.tokenizer.get_vocab().values())
    id_type = np.dtype("<u2") if max_token_id < 1 << 16 else ID_TYPE
    broadcast_encoder = encoder.shared(spark)
    store_path = target.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            _EncodedBatch(
                batch["doc_id"][chunk],
                *broadcast_encoder.value.encode(batch["text"][chunk], end_id),
            )
            for batch in batches
            for chunk in byte_slices(batch["text"])
        )
        for shard_index, first in enumerate(encoded_batches):
            entry = _write_shard(
                store_path, chain([first], encoded_batches), id_type, shard_tokens
            )
            sort_keys = {
                "task": [TaskContext.get().partitionId()],
                "number": [shard_index],
            }
            yield pa.record_batch(entry | sort_keys)

    sort_cols = [F.asc_nulls_last("doc_id"), "lot"]
    salted_rows = SaltedRows.of_documents(
        documents.select(F.col("doc_id").cast("long"), "text")
    )
    sorted_df = (
        salted_rows.drawn(shard_tokens)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    shards_df = sorted_df.select("doc_id", valid_text().alias("text")).mapInArrow(
        write_partition, _SHARD_SCHEMA
    )
    start_offset = sum_preceding("n_tokens", Window.orderBy("task", "number"))
    manifest_df = shards_df.withColumn("start", start_offset).drop("task", "number")
    manifest_df.write.parquet(target.resolve("manifest"))


def read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the manifest, one row per shard. `start` is the token count of all preceding shards."""
    return spark.read.parquet(f"{store_dir}/manifest")


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and 32-bit `ids`."""
    distribute_package(spark)
    store_path = HadoopDirectory(spark, store_dir).path
    manifest_df = read_manifest(spark, store_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from Shard(store_path, entry).documents()

    repartitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class Shard:
    """Random-access reader for the shard described by the manifest row `entry`."""

    def __init__(self, store_dir: str, entry: Mapping):
        self._entry = entry
        self._id_type = np.dtype(f"<u{entry['id_bytes']}")
        self._files, shards_dir = resolve_arrow_path(f"{store_dir}/shards")
        self._path = f"{shards_dir}/{entry['name']}"
        with self._files.open_input_file(f"{self._path}.index") as index:
            if index.read(len(_SIGNATURE)) != _SIGNATURE:
                raise ValueError(f"{self._path}.index is no index of a token store")
            self._boundaries = EliasFano.read(index)
            self._id_steps = EliasFano.read(index)

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, position: int) -> np.ndarray:
        """Return the token ids of the document at `position` in the shard."""
        return self._read_ids(*self._boundaries.at([position, position + 1]).tolist())

    def positions_of(self, doc_id: int) -> range:
        """Return the positions of documents with `doc_id`, or an empty range if there are none."""

        def get_doc_id(position: int) -> int:
            return self._doc_ids(np.array([position]))[0].as_py()

        non_null_positions = range(self._id_steps.count)
        start = bisect_left(non_null_positions, doc_id, key=get_doc_id)
        return range(
            start, bisect_right(non_null_positions, doc_id, lo=start, key=get_doc_id)
        )

    def documents(self) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order, in batches of a few megabytes."""
        for start in range(0, len(self), _DOCUMENTS_PER_READ):
            positions = np.arange(
                start, min(start + _DOCUMENTS_PER_READ, len(self)) + 1
            )
            boundaries = self._boundaries.at(positions).astype(np.int64)
            for chunk in row_slices(boundaries, SLICE_BYTES // self._id_type.itemsize):
                offsets = boundaries[chunk.start : chunk.stop + 1]
                ids = self._read_ids(int(offsets[0]), int(offsets[-1]))
                yield pa.record_batch(
                    {
                        "doc_id": self._doc_ids(positions[chunk]),
                        "start": self._entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary(ids.astype(ID_TYPE), offsets - offsets[0]),
                    }
                )

    def _doc_ids(self, positions: np.ndarray) -> pa.Array:
        has_id = positions < self._id_steps.count
        id_offsets = np.zeros(len(positions), np.int64)
        id_offsets[has_id] = self._id_steps.at(positions[has_id]).view(np.int64)
        return pa.array(id_offsets + (self._entry["first_doc_id"] or 0), mask=~has_id)

    def _read_ids(self, start: int, end: int) -> np.ndarray:
        id_bytes = self._id_type.itemsize
        with self._files.open_input_file(f"{self._path}.ids") as ids_file:
            content = ids_file.read_at((end - start) * id_bytes, start * id_bytes)
        return np.frombuffer(content, self._id_type, count=end - start)


class _EncodedBatch(NamedTuple):
    """A batch of consecutive tokenized documents."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def _write_shard(
    store_dir: str,
    batches: Iterator[_EncodedBatch],
    id_type: np.dtype,
    shard_tokens: int,
) -> dict:
    """Write batches until the shard is full and return its manifest row as a dict of columns."""
    (fs, shards_dir), name = resolve_arrow_path(f"{store_dir}/shards"), uuid4().hex
    fs.create_dir(shards_dir)
    doc_id_chunks, lengths, token_count = [], [], 0
    with fs.open_output_stream(f"{shards_dir}/{name}.ids") as out:
        for batch in batches:
            out.write(batch.ids.astype(id_type).tobytes())
            doc_id_chunks.append(batch.doc_ids.drop_null().to_numpy().copy())
            lengths.append(np.diff(batch.bounds))
            token_count += len(batch.ids)
            if token_count >= shard_tokens:
                break
    doc_ids = np.concatenate(doc_id_chunks)
    boundaries = lengths_to_bounds(np.concatenate(lengths))
    with fs.open_output_stream(f"{shards_dir}/{name}.index") as out:
        out.write(_SIGNATURE + EliasFano.of(boundaries).to_bytes())
        out.write(EliasFano.of((doc_ids - doc_ids[:1]).view(np.uint64)).to_bytes())
    return {
        "name": [name],
        "id_bytes": [id_type.itemsize],
        "n_documents": [len(boundaries) - 1],
        "n_tokens": [token_count],
        "first_doc_id": pa.array(doc_ids[:1].tolist() or [None], pa.int64()),
        "last_doc_id": pa.array(doc_ids[-1:].tolist() or [None], pa.int64()),
    }
