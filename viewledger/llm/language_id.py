"""Language identification with unigram models over a fixed public subword vocabulary.

Only each language's piece probabilities are learned, by expectation maximisation. Texts are scored
with the forward algorithm, which sums over all segmentations of each word, so no language is
penalised by one tokenizer's choice of segmentation.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.json_text import nested_literal
from viewledger.llm.arrays import factorize, bounds_to_row_indices
from viewledger.llm.frames import valid_text, with_computed_columns
from viewledger.llm.tokenizing import read_vocabulary
from viewledger.llm.unigram_lattice import Lattice, PieceTrie
from viewledger.llm.words import WordCache, Words
from viewledger.operators.rows import top_n_per_key
from viewledger.sources.shipping import distribute_package

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 1000

# Limits the size of the broadcast model, which takes four bytes per language and piece.
MAX_LANGUAGES = 500

_TRAINING_ITERATIONS = 4
_UNIFORM_SHARE = 0.01
_SPACE_SHARE = 0.2
_WORDS_PER_LATTICE = 20_000


@dataclass
class LanguageModel:
    """Unigram models with one row of `probabilities` per language, over the pieces in `trie`."""

    trie: PieceTrie
    languages: list[str]
    probabilities: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its posterior under a uniform prior.

        The posterior includes a background model that accounts for languages unseen in training.
        """
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        words = Words(texts)
        word_scores, codes = self._memo.look_up(words.spelled())
        by_language = (
            word_scores.flatten().to_numpy().reshape(-1, len(self.languages) + 1).T
        )
        rows = bounds_to_row_indices(words.bounds)
        totals = np.array(
            [np.bincount(rows, scores[codes], len(texts)) for scores in by_language]
        )
        likelihoods = np.exp(totals - totals.max(axis=0))
        posterior = likelihoods[:-1].max(axis=0) / likelihoods.sum(axis=0)
        predicted = np.array(self.languages, object)[totals[:-1].argmax(axis=0)]
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        return np.where(has_letter, predicted, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )

    @cached_property
    def _memo(self) -> WordCache:
        trie = self.trie
        probabilities = [*self.probabilities, _background_probabilities(trie)]

        def score_words(words: pa.Array) -> pa.Array:
            scores = [np.empty((0, len(probabilities)))]
            for lattice in _build_lattices(trie, words):
                scores.append(
                    np.column_stack([*map(lattice.log_likelihoods, probabilities)])
                )
            flat_scores = np.concatenate(scores).astype(np.float32).ravel()
            return pa.FixedSizeListArray.from_arrays(flat_scores, len(probabilities))

        return WordCache(score_words)


def train(
    labelled_df: DataFrame,
    vocabulary_file: str,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> LanguageModel:
    """Train a model on the full `text` of at most `sample_documents` distinct rows per `lang`.

    Each line of `vocabulary_file` starts with a base64-encoded piece, as in rank files. Rows with a
    null language or no letters are ignored. Each language is fitted in a separate task.
    """
    distribute_package(labelled_df.sparkSession)
    lines = read_vocabulary(vocabulary_file).splitlines()
    trie = PieceTrie([b64decode(line.split()[0]) for line in lines if line])
    trie_bc = labelled_df.sparkSession.sparkContext.broadcast(trie)

    def fit(sample: pa.Table) -> pa.Table:
        probabilities = _estimate_piece_probabilities(trie_bc.value, sample["text"])
        return pa.table(
            {"lang": sample["lang"][:1], "probabilities": [probabilities.tobytes()]}
        )

    sample_df = _sample_per_language(labelled_df, sample_documents)
    fitted_df = sample_df.groupBy("lang").applyInArrow(
        fit, "lang string, probabilities binary"
    )
    rows = sorted(fitted_df.collect())
    probabilities = np.array(
        [np.frombuffer(row.probabilities, np.float32) for row in rows]
    )
    return LanguageModel(trie, [row.lang for row in rows], probabilities)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, based only on the full `text`.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no
    languages. Text in an unseen script gets a known language with a score near 0. Ties are broken
    alphabetically. Returns one row per input row, replacing existing columns of the same name.
    Requires no shuffle.
    """
    uncached_model = LanguageModel(model.trie, model.languages, model.probabilities)
    model_bc = documents.sparkSession.sparkContext.broadcast(uncached_model)
    schema = "lang_pred string, score double"
    return with_computed_columns(
        documents, valid_text(), lambda texts: model_bc.value.classify(texts), schema
    )


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` distinct texts with the smallest hashes for each language.

    Approximate distinct counts set a hash cutoff per language, so few extra rows are shuffled.
    """
    valid_df = labelled_df.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    unit_hash = F.xxhash64("text") / 2.0**64 + 0.5
    counts = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct(unit_hash))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"there are more than {MAX_LANGUAGES} different values of lang"
        )
    cutoffs = {lang: (1.5 * sample_size + 50) / count for lang, count in counts}
    sample_df = valid_df.filter(
        unit_hash <= nested_literal(cutoffs, "map<string, double>")[F.col("lang")]
    )
    distinct_df = sample_df.select("lang", valid_text().alias("text")).distinct()
    # An explicit partition count stops AQE from coalescing small partitions into a single task.
    partitioned_df = distinct_df.repartition(2 * len(counts) + 1, "lang")
    return top_n_per_key(partitioned_df, ["lang"], [unit_hash], sample_size)


def _estimate_piece_probabilities(
    trie: PieceTrie, texts: pa.ChunkedArray
) -> np.ndarray:
    unique_words, codes = factorize(Words(texts).spelled())
    counts = np.split(
        np.bincount(codes), range(0, len(unique_words), _WORDS_PER_LATTICE)[1:]
    )
    lattices = list(_build_lattices(trie, unique_words))
    probabilities = np.full(trie.size, 1 / trie.size)
    for _ in range(_TRAINING_ITERATIONS):
        expected = sum(
            lat.expected_counts(probabilities, n) for lat, n in zip(lattices, counts)
        )
        probabilities = (
            1 - _UNIFORM_SHARE
        ) * expected / expected.sum() + _UNIFORM_SHARE / trie.size
    return probabilities.astype(np.float32)


def _background_probabilities(trie: PieceTrie) -> np.ndarray:
    """Return uniform piece probabilities, with extra mass on the space that starts each word."""
    probabilities = np.full(trie.size, (1 - _SPACE_SHARE) / trie.size, np.float32)
    probabilities[trie.piece_of_byte(ord(" "))] += _SPACE_SHARE
    return probabilities


def _build_lattices(trie: PieceTrie, words: pa.Array) -> Iterator[Lattice]:
    """Yield batched lattices of lowercased words, reduced to space-prefixed runs of letters."""
    prefixed = pc.binary_join_element_wise(
        "", pc.utf8_lower(words.cast(pa.string())), " "
    )
    normalized = pc.ascii_rtrim(
        pc.replace_substring_regex(prefixed, r"[^\pL\pM]+", " "), " "
    )
    for start in range(0, len(normalized), _WORDS_PER_LATTICE):
        yield Lattice(trie, normalized.slice(start, _WORDS_PER_LATTICE))
