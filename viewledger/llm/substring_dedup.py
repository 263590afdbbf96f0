"""Remove passages duplicated from an earlier document using seed-and-extend matching.

1. **Winnow** (Schleimer et al., 2003). In each window of `min_words` words, the n-gram with the
   minimum hash is selected as an anchor. Identical windows select the same anchor, so sufficiently
   long duplicates always share one, even though only about one word in five starts an anchor.
2. **Seed.** Documents are joined on their anchors. An anchor that occurs more than once is a seed.
3. **Extend.** Each seed is extended word by word in both directions, and matches wherever the left
   and right extensions together complete a window. All occurrences of an anchor are compared at
   once by their extension fingerprints, so the cost is linear rather than quadratic in the number
   of documents containing a passage.
4. **Merge into maximal repeats.** Overlapping or adjacent matches are merged and removed.

Extensions are compared by a 96-bit hash rather than by their text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.llm.arrays import (
    lengths_to_bounds,
    bounds_to_row_indices,
    run_bounds,
    to_binary,
)
from viewledger.llm.blocks import (
    PARTIAL_AGGREGATES_SCHEMA,
    DocumentBlocks,
    FingerprintAggregator,
    short_tags,
)
from viewledger.llm.frames import other_columns, valid_text
from viewledger.llm.words import (
    HASH_MULTIPLIER,
    Words,
    mix_hashes,
    sequence_fingerprints,
)

MIN_WORDS = 13
ANCHOR_WORDS = 5

_ADDED_COLUMNS_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start long, end long>>"


def remove_duplicate_substrings(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every sequence of `min_words` words in `text` that occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and matched against the original input without
    normalisation. Whitespace after a removed span is removed too; all other whitespace is
    preserved. Adds `n_words`, `n_removed` and `repeats` (the maximal removed spans as word ranges,
    end exclusive), replacing existing columns with those names. Other columns are preserved.

    Returns one row per input row. Null text stays null and has zero words. Duplicates within a
    document or between rows with the same id are kept. Rows with a null id are excluded from
    matching: they lose no words and cause no removals from other rows.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    input_df = documents.select(
        F.struct(*other_columns(documents, added_schema.names)).alias("row"),
        F.col("doc_id").cast("long"),
        valid_text().alias("text"),
    )
    schema = StructType([input_df.schema["row"], *added_schema])
    blocks = DocumentBlocks(input_df, block_bytes)
    count_agg = FingerprintAggregator(blocks.count, np.add, np.uint8)
    min_id_agg = FingerprintAggregator(blocks.count, np.minimum, np.int64)

    def count_anchors(block: pa.Table) -> pa.Table:
        anchors = _Anchors(block, min_words, anchor_words)
        tags = short_tags(anchors.distinct)
        return count_agg.report(block, anchors.distinct, tags, anchors.counts)

    def extend_seeds(block: pa.Table, aggregates: pa.Table) -> _SeedExtensions:
        anchors = _Anchors(block, min_words, anchor_words)
        return _SeedExtensions(
            anchors, is_seed=count_agg.combined(anchors.counts, aggregates) > 1
        )

    def aggregate_extensions(block: pa.Table, aggregates: pa.Table) -> pa.Table:
        extensions = extend_seeds(block, aggregates)
        return min_id_agg.report(
            block, extensions.distinct, extensions.tags(), extensions.first_holders
        )

    def remove_matches(block: pa.Table, aggregates: pa.Table) -> pa.Table:
        extensions = extend_seeds(block, aggregates.filter(pc.field("on_anchors")))
        extension_aggregates = aggregates.filter(~pc.field("on_anchors"))
        matches = extensions.held_earlier(
            min_id_agg.combined(extensions.first_holders, extension_aggregates)
        )
        spans = _merge_match_spans(extensions.words, matches, min_words)
        return _remove_spans(block, extensions.words, *spans).cast(
            to_arrow_schema(schema)
        )

    seeds_df = blocks.answer(
        blocks.map(count_anchors, PARTIAL_AGGREGATES_SCHEMA), count_agg
    )
    min_ids_df = blocks.answer(
        blocks.map_with(seeds_df, aggregate_extensions, PARTIAL_AGGREGATES_SCHEMA),
        min_id_agg,
    )
    aggregates_df = seeds_df.withColumn("on_anchors", F.lit(True)).unionByName(
        min_ids_df.withColumn("on_anchors", F.lit(False))
    )
    return blocks.map_with(aggregates_df, remove_matches, schema).select(
        "row.*", *added_schema.names
    )


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the first on ties."""
    window_count = max(len(hashes) - window_size + 1, 0)
    offset_bits = (window_size - 1).bit_length()
    masked_hashes = hashes >> offset_bits << offset_bits
    min_hashes = masked_hashes[:window_count].copy()
    for offset in range(1, window_size):
        np.minimum(
            min_hashes,
            masked_hashes[offset : offset + window_count] + offset,
            out=min_hashes,
        )
    return np.arange(window_count) + (min_hashes & ((1 << offset_bits) - 1)).astype(
        np.int64
    )


class _Anchors:
    """The winnowed anchors of a block, each selected by a run of consecutive windows."""

    def __init__(self, block: pa.Table, min_words: int, anchor_words: int):
        self.length = anchor_words
        self.reach = min_words - anchor_words
        self.words = Words(block["text"])
        self.word_prints = self.words.fingerprints()
        self.doc_ids = block["doc_id"].fill_null(0).to_numpy()
        has_id = np.repeat(block["doc_id"].is_valid().to_numpy(), self.words.counts)
        window_starts = self.words.window_starts(min_words)
        self.windows = window_starts[has_id[window_starts]]

        ngram_hashes = sequence_fingerprints(self.word_prints, anchor_words)
        anchor_positions = winnow(ngram_hashes, self.reach + 1)[self.windows]
        runs = run_bounds(anchor_positions)
        self.positions = anchor_positions[runs[:-1]]
        self.window_counts = np.diff(runs)
        # Minimum hashes are skewed towards low values, so rehash them to spread them uniformly.
        self.prints = mix_hashes(ngram_hashes[self.positions])
        self.distinct, self.places = np.unique(self.prints, return_inverse=True)
        self.counts = np.minimum(np.bincount(self.places), 2)


class _SeedExtensions:
    """Seeds extended left and right to cover each window that selected them."""

    def __init__(self, anchors: _Anchors, is_seed: np.ndarray):
        is_seed = is_seed[anchors.places]
        positions = anchors.positions[is_seed]
        max_length = anchors.reach
        left_hashes = _extension_fingerprints(
            anchors.word_prints, positions, -1, max_length
        )
        right_hashes = _extension_fingerprints(
            anchors.word_prints, positions + anchors.length - 1, +1, max_length
        )

        self.words = anchors.words
        self._starts = anchors.windows[np.repeat(is_seed, anchors.window_counts)]
        seed_indices = bounds_to_row_indices(
            lengths_to_bounds(anchors.window_counts[is_seed])
        )
        left_lengths = positions[seed_indices] - self._starts
        self._anchor_prints = anchors.prints[is_seed][seed_indices]
        prefix_hashes = mix_hashes(
            self._anchor_prints + left_hashes[left_lengths, seed_indices]
        )
        hashes = mix_hashes(
            prefix_hashes + right_hashes[max_length - left_lengths, seed_indices]
        )
        self.distinct, self._places = np.unique(hashes, return_inverse=True)

        self._holders = anchors.doc_ids[_get_text_indices(self.words, positions)][
            seed_indices
        ]
        self.first_holders = np.full(len(self.distinct), np.iinfo(np.int64).max)
        np.minimum.at(self.first_holders, self._places, self._holders)

    def tags(self) -> np.ndarray:
        """Return each distinct extension's match key: a 32-bit anchor tag and its fingerprint."""
        anchor_tags = np.empty(len(self.distinct), np.uint32)
        anchor_tags[self._places] = short_tags(self._anchor_prints)
        return np.column_stack(
            [anchor_tags, self.distinct.view(np.uint32).reshape(-1, 2)]
        )

    def held_earlier(self, min_doc_ids: np.ndarray) -> np.ndarray:
        """Return the starting word index of extensions that also occur under a smaller `doc_id`."""
        return self._starts[min_doc_ids[self._places] < self._holders]


def _extension_fingerprints(
    word_hashes: np.ndarray, edges: np.ndarray, direction: int, max_length: int
) -> np.ndarray:
    """Return a matrix whose row `n` holds the fingerprint of the `n` words beyond each edge."""
    hashes = np.zeros((max_length + 1, len(edges)), np.uint64)
    for step in range(1, max_length + 1):
        next_word_hashes = word_hashes.take(edges + direction * step, mode="clip")
        hashes[step] = hashes[step - 1] * HASH_MULTIPLIER + next_word_hashes
    return hashes


def _get_text_indices(words: Words, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, positions, "right") - 1


def _merge_match_spans(
    words: Words, matches: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent matches within each text and return their starts and ends."""
    is_boundary = np.ones(len(matches) + 1, bool)
    is_boundary[1:-1] = (np.diff(matches) > length) | (
        np.diff(_get_text_indices(words, matches)) > 0
    )
    return matches[is_boundary[:-1]], matches[is_boundary[1:]] + length


def _remove_spans(
    block: pa.Table, words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    text_indices = _get_text_indices(words, starts)
    span_bounds = np.searchsorted(text_indices, np.arange(len(block) + 1))
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(next_word_starts, words.text_bounds[text_indices + 1])

    segment_bounds = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
    )
    deduped_bounds = (
        words.text_bounds - lengths_to_bounds(byte_ends - byte_starts)[span_bounds]
    )
    deduped_texts = to_binary(words.data[keep_mask], deduped_bounds).cast(pa.string())

    text_starts = words.bounds[text_indices]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.table(
        {
            "row": block["row"],
            "text": pc.if_else(block["text"].is_valid(), deduped_texts, None),
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_bounds(ends - starts)[span_bounds]),
            "repeats": pa.ListArray.from_arrays(span_bounds, spans),
        }
    )
