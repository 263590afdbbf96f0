"""Convert documents to sets of word shingles, ordered for prefix filtering."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
)
from viewledger.llm.blocks import (
    PARTIAL_AGGREGATES_SCHEMA,
    DocumentBlocks,
    FingerprintAggregator,
    short_tags,
)
from viewledger.llm.words import Words, sequence_fingerprints

MAX_MATCHES = 8

_SETS_SCHEMA = (
    "doc_id long, size long, shared array<long>, matches long, centrality double"
)


def build_ordered_sets(
    documents: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    block_bytes: int | None,
) -> DataFrame:
    """Return one row per document, with the `size` of its shingle set and a unique `set_id`.

    `shared` holds the 64-bit fingerprints of shingles that also occur in other documents, in
    ascending order of corpus-wide document frequency. Shingles unique to a document would sort
    first, but they can't match, so only their count is kept. `shared` is null if it is too short to
    reach the threshold, which prunes most documents. Identical sets have the same `content`.
    `matches` is the result of `required_matches`, and `centrality` is highest for the most
    representative member of a group of similar documents.
    """
    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    blocks = DocumentBlocks(texts_df, block_bytes)
    doc_freq_agg = FingerprintAggregator(blocks.count, np.add, np.uint32)

    def count_shingles(block: pa.Table) -> pa.Table:
        sets = _BlockSets(block, shingle_words)
        return doc_freq_agg.report(
            block, sets.distinct, short_tags(sets.distinct), sets.counts
        )

    def sort_shingles(block: pa.Table, aggregates: pa.Table) -> pa.Table:
        sets = _BlockSets(block, shingle_words)
        return sets.ordered(doc_freq_agg.combined(sets.counts, aggregates), threshold)

    sets_df = blocks.map_with(
        blocks.answer(
            blocks.map(count_shingles, PARTIAL_AGGREGATES_SCHEMA), doc_freq_agg
        ),
        sort_shingles,
        _SETS_SCHEMA,
    )
    numbered_df = sets_df.withColumn("set_id", F.monotonically_increasing_id())
    # A set containing a unique shingle can't be a duplicate of another set.
    unique_set_id = F.when(
        F.array_size("shared") < F.col("size"), F.col("set_id")
    ).alias("own")
    hashes = F.xxhash64("shared").alias("high"), F.hash("shared").alias("low")
    return numbered_df.withColumn("content", F.struct(*hashes, unique_set_id))


def required_matches(
    doc_freqs: np.ndarray,
    bounds: np.ndarray,
    sizes: np.ndarray,
    min_overlaps: np.ndarray,
) -> np.ndarray:
    """Return the number of prefix tokens a candidate must share with each set.

    Each additional required match adds one token to the prefix compared against every candidate.
    In return, a candidate must contain that many prefix tokens, which bounds how many need full
    verification. The number with the lowest estimated cost is chosen. `doc_freqs` holds the
    document frequencies of the sets' shared tokens, in order; `min_overlaps` holds the minimum
    overlap needed to match each set.
    """
    match_counts = np.minimum(
        np.arange(1, MAX_MATCHES + 1), np.maximum(min_overlaps, 1)[:, None]
    )
    prefix_ends = np.clip(
        (bounds[1:] - min_overlaps)[:, None] + match_counts,
        bounds[:-1, None],
        bounds[1:, None],
    )
    cumulative_hits = lengths_to_bounds(doc_freqs.astype(np.int64) - 1)
    prefix_hits = cumulative_hits[prefix_ends] - cumulative_hits[bounds[:-1, None]]
    max_candidates = np.minimum.accumulate(prefix_hits / match_counts, axis=1)
    filter_cost = max_candidates[:, :1] * (
        (sizes - min_overlaps)[:, None] + match_counts
    )
    return np.argmin(filter_cost + max_candidates * sizes[:, None], axis=1) + 1


class _BlockSets:
    """A block's `distinct` shingles, the rows that contain them, and the row count per shingle."""

    def __init__(self, block: pa.Table, shingle_words: int):
        self._doc_ids = block["doc_id"]
        shingles, bounds = _hash_shingles(
            Words(pc.ascii_lower(block["text"])), shingle_words
        )
        self.distinct, inverse = np.unique(shingles, return_inverse=True)
        self._rows, self._places = _sorted_distinct_pairs(
            bounds_to_row_indices(bounds), inverse
        )
        self.counts = np.bincount(self._places)

    def ordered(self, doc_freqs: np.ndarray, threshold: Fraction) -> pa.Table:
        """Return this block's `build_ordered_sets` rows, given corpus-wide document frequencies."""
        row_count = len(self._doc_ids)
        is_shared = doc_freqs[self._places] > 1
        sizes = np.bincount(self._rows, minlength=row_count)
        min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
        can_match = (
            np.bincount(self._rows[is_shared], minlength=row_count) >= min_overlaps
        )
        can_match &= (sizes > 0) & self._doc_ids.is_valid().to_numpy()

        # The stable sort breaks ties by fingerprint, so the order is consistent across blocks.
        freq_order = np.flatnonzero(doc_freqs > 1)
        freq_order = freq_order[np.argsort(doc_freqs[freq_order], kind="stable")]
        ranks = np.empty(len(doc_freqs), np.int64)
        ranks[freq_order] = np.arange(len(freq_order))
        mask = is_shared & can_match[self._rows]
        rows, sorted_ranks = _sorted_distinct_pairs(
            self._rows[mask], ranks[self._places[mask]]
        )
        tokens = freq_order[sorted_ranks]
        bounds = np.searchsorted(rows, np.arange(row_count + 1))

        fingerprints = self.distinct[tokens].view(np.int64)
        log_freq_sums = np.bincount(
            rows, np.log(doc_freqs[tokens]), minlength=row_count
        )
        return pa.table(
            {
                "doc_id": self._doc_ids,
                "size": sizes,
                "shared": pa.ListArray.from_arrays(
                    bounds, fingerprints, mask=pa.array(~can_match)
                ),
                "matches": required_matches(
                    doc_freqs[tokens], bounds, sizes, min_overlaps
                ),
                "centrality": log_freq_sums / np.sqrt(np.maximum(sizes, 1)),
            }
        )


def _hash_shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle fingerprints and per-text bounds. Short texts are padded to one shingle."""
    pad_counts = np.where(words.counts > 0, np.maximum(length - words.counts, 0), 0)
    padded = np.insert(words.fingerprints(), np.repeat(words.bounds[1:], pad_counts), 0)
    word_counts = words.counts + pad_counts
    shingle_counts = np.maximum(word_counts - length + 1, 0)
    starts = concat_ranges(lengths_to_bounds(word_counts)[:-1], shingle_counts)
    return sequence_fingerprints(padded, length)[starts], lengths_to_bounds(
        shingle_counts
    )


def _sorted_distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    pairs = pairs[run_bounds(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF
