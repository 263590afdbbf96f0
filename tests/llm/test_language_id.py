"""Test the forward algorithm against brute force, and language ID on held-out texts."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.building import make_df, collect_sorted_rows
from tests.llm.corpora import documents, edge_case_documents, with_extra_columns
from viewledger.llm import language_id, queries
from viewledger.llm.tokenizing import vocabulary_file
from viewledger.llm.unigram_lattice import PART_BYTES, Lattice, PieceTrie

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aba",
    b"abab",
    b"bbbb",
    b"\xffa",
]
PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
WORDS = [b"ababab", b"", b"a", b"bbbbb\xffab", b"abc", b"bbb"]

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["the", "ing", "er", "on", "st", "an", "ly"],
    "bb": ["sch", "ung", "er", "ei", "st", "an", "ü"],
    "cc": ["ción", "que", "er", "on", "os", "an", "ñ"],
}


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    ]
    return [
        [i, *rest]
        for i in prefix_ids
        for rest in enumerate_segmentations(word[len(PIECES[i]) :])
    ] or [[]]


def random_text(rng: Random, lang: str, num_words: int) -> str:
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return vocabulary_file(queries.MULTILINGUAL_PIECES)


@pytest.fixture(scope="module")
def model(spark, vocabulary) -> language_id.LanguageModel:
    rng = Random(0)
    rows = [(lang, random_text(rng, lang, 40)) for lang in SYLLABLES for _ in range(60)]
    mislabelled_duplicates = [("aa", random_text(rng, "bb", 40))] * 100
    invalid_rows = [(None, "no label"), ("dd", None), ("ee", "123")]
    train_df = make_df(
        spark, rows + mislabelled_duplicates + invalid_rows, "lang string, text string"
    )
    return language_id.train(train_df, vocabulary, sample_documents=50)


def test_forward_algorithm_sums_all_segmentations():
    expected = [
        sum(PROBABILITIES[path].prod() for path in enumerate_segmentations(word))
        for word in WORDS
    ]
    actual = Lattice(PieceTrie(PIECES), pa.array(WORDS)).log_likelihoods(PROBABILITIES)
    assert actual == pytest.approx(np.log(expected))


def test_expected_counts_weight_segmentations_by_probability():
    expected = np.zeros(len(PIECES))
    counts = np.arange(1, len(WORDS) + 1)
    for word, count in zip(WORDS, counts):
        paths = enumerate_segmentations(word)
        weights = np.array([PROBABILITIES[path].prod() for path in paths])
        for path, weight in zip(paths, weights / weights.sum()):
            for piece_id, occurrences in Counter(path).items():
                expected[piece_id] += count * weight * occurrences
    lattice = Lattice(PieceTrie(PIECES), pa.array(WORDS))
    assert lattice.expected_counts(PROBABILITIES, counts) == pytest.approx(expected)


def test_long_word_likelihood_includes_every_byte():
    length = 1000 * PART_BYTES + 5
    [actual] = Lattice(PieceTrie(PIECES), pa.array([b"z" * length])).log_likelihoods(
        PROBABILITIES
    )
    assert actual == pytest.approx(length * math.log(PROBABILITIES[ord("z")]))


def test_identifies_language_of_held_out_texts(spark, model):
    rng = Random(1)
    rows = [
        (lang, random_text(rng, lang, 8).upper())
        for lang in SYLLABLES
        for _ in range(100)
    ]
    mixed_language_row = (
        "cc",
        random_text(rng, "aa", 20_000) + " " + random_text(rng, "cc", 60_000),
    )
    df = make_df(spark, [*rows, mixed_language_row], "truth string, text string")
    predictions = language_id.identify(df, model).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert all(
        row.lang_pred == row.truth and 0.5 < row.score <= 1 for row in predictions
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    spark, model
):
    rows = [*edge_case_documents(), (70, "12 + 30 🙂"), (71, "ไทย")]
    df = with_extra_columns(documents(spark, rows), "score", "lang")
    predictions = language_id.identify(df, model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter and 0 <= row.score <= has_letter
    [unknown_script_row] = [row for row in predictions if row.doc_id == 71]
    assert (
        unknown_script_row.lang_pred in model.languages
        and unknown_script_row.score < 0.1
    )


def test_tie_resolves_to_first_language(model):
    tied_model = language_id.LanguageModel(
        model.trie, ["one", "two"], model.probabilities[[0, 0]]
    )
    [language], [score] = tied_model.classify(
        pa.array([random_text(Random(2), "aa", 20)])
    )
    assert (language, score) == ("one", pytest.approx(0.5))


def test_handles_empty_input(spark, vocabulary, model):
    assert language_id.identify(documents(spark, []), model).collect() == []
    empty_model = language_id.train(
        make_df(spark, [], "lang string, text string"), vocabulary
    )
    result_df = language_id.identify(documents(spark, [(1, "text")]), empty_model)
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("und", 0.0)]
