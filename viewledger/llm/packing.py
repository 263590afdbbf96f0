"""Pack documents into training sequences with little padding and no unnecessary splits.

Uses best-fit decreasing as in Ding et al., "Fewer Truncations Improve Language Modeling" (2024):
only documents longer than a sequence are split, and each piece, longest first, is assigned to the
sequence with the least remaining capacity that fits it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.arrays import lengths_to_bounds, bounds_to_row_indices, to_binary
from viewledger.llm.frames import byte_slices, other_columns, valid_text
from viewledger.llm.tokenizing import TextEncoder
from viewledger.sources.scratch import checkpointed
from viewledger.sources.shipping import distribute_package

CAPACITY = 2048

# Pieces packed per task: enough to find complementary lengths for every piece.
GROUP_PIECES = 100_000

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = "turn long, sequence_id long, offset long"


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids`. A null or empty text yields only `end_id`. Every row is treated as a document, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    encoder = TextEncoder(tokenizer_file).shared(documents.sparkSession)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in byte_slices(batch["text"]):
                ids, bounds = encoder.value.encode(batch["text"][row_slice], end_id)
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], ids, bounds, capacity
                )

    texts = documents.select(F.col("doc_id").cast("long"), valid_text().alias("text"))
    return texts.mapInArrow(chunk_batches, _PIECES_SCHEMA)


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset`, replacing existing columns of the same name.

    Pieces are distributed round-robin into groups of about `group_pieces`, so all groups have a
    similar length distribution. Packing uses only the lengths, so other columns may be of any size.
    Pieces of equal length keep their input order. Both columns are null for a piece whose `length`
    is null, below 1 or above `capacity`.
    """
    distribute_package(pieces.sparkSession)
    payload = F.struct(*other_columns(pieces, ["sequence_id", "offset"])).alias("piece")
    indexed_df = checkpointed(
        pieces.select(payload, F.monotonically_increasing_id().alias("turn"))
    )
    num_groups = max(1, math.ceil(indexed_df.count() / group_pieces))

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("turn", "ascending")])
        bin_ids, offsets = best_fit(table["length"].to_numpy(), capacity)
        sequence_ids = bin_ids * num_groups + table["group"][0].as_py()
        return pa.table(
            {"turn": table["turn"], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Hash the partition id (the high bits of `turn`) to stagger each partition's starting group.
    group_id = F.pmod(
        F.col("turn") + F.hash(F.shiftright("turn", 33)), F.lit(num_groups)
    )
    assigned_df = indexed_df.select("turn", "piece.length", group_id.alias("group"))
    valid_df = assigned_df.filter(F.col("length").between(1, capacity))
    placements = valid_df.groupBy("group").applyInArrow(pack_group, _PLACEMENTS_SCHEMA)
    return indexed_df.join(placements, "turn", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    assigned_df = packed_df.filter(F.isnotnull("sequence_id"))
    sequences = assigned_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Run best-fit bin packing in input order and return each item's bin id and offset."""
    bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
    open_bins, num_bins = OpenBins(capacity), 0
    for i, size in enumerate(sizes.tolist()):
        best_bin = open_bins.take_tightest(size)
        if best_bin is None:
            best_bin = (num_bins, capacity)
            num_bins = num_bins + 1
        bin_id, remaining = best_bin
        bin_ids[i], offsets[i] = bin_id, capacity - remaining
        if remaining > size:
            open_bins.put(bin_id, remaining - size)
    return bin_ids, offsets


class OpenBins:
    """A segment tree over remaining capacities, with `O(log(capacity))` insertion and removal.

    Leaf `r` represents bins with remaining capacity `r`. Each node flags a non-empty subtree.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, remaining: int) -> None:
        """Insert a bin with the given `remaining` capacity."""
        self._bins[remaining].append(bin_id)
        node = self._leaves + remaining
        while node and not self._occupied[node]:
            self._occupied[node] = True
            node //= 2

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fitting bin for `size` and return its id and remaining capacity, or None."""
        remaining = self._least_room(size)
        if remaining is None:
            return None
        bin_id = self._bins[remaining].pop()
        node = self._leaves + remaining
        is_empty = not self._bins[remaining]
        while node and is_empty:
            self._occupied[node] = False
            node, is_empty = node // 2, not self._occupied[node ^ 1]
        return bin_id, remaining

    def _least_room(self, size: int) -> int | None:
        occupied = self._occupied
        node = self._leaves + size
        if not occupied[node]:
            while node > 1 and (node % 2 or not occupied[node + 1]):
                node //= 2
            if node == 1:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if occupied[2 * node] else 2 * node + 1
        return node - self._leaves


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_bounds = lengths_to_bounds(-(-np.diff(bounds) // capacity))
    doc_indices = bounds_to_row_indices(piece_bounds)
    piece_indices = np.arange(len(doc_indices)) - piece_bounds[doc_indices]
    token_bounds = np.append(bounds[doc_indices] + piece_indices * capacity, len(ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(token_bounds),
            "ids": to_binary(ids, token_bounds),
        }
    )
