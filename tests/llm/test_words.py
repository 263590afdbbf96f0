"""Test batched word splitting, fingerprinting and encoding."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.corpora import EDGE_CASE_TEXTS, split_into_words
from viewledger.llm.arrays import row_slices
from viewledger.llm.tokenizing import TextEncoder
from viewledger.llm.words import WordCache, Words, sequence_fingerprints

EDGE_CASE_TEXT = st.text("\x00\x01 \n\t\r\x0b\x1c\x85    　ab'sÉ́Σ1.🙂", max_size=12)
TEXTS = st.lists(st.none() | EDGE_CASE_TEXT | st.text(max_size=8), max_size=6)


@pytest.fixture(scope="module", params=["word_tokenizer", "byte_tokenizer"])
def encoder(request) -> TextEncoder:
    return TextEncoder(request.getfixturevalue(request.param))


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words(pa.array(["sliced off", *texts])[1:])
    decoded = [word.decode() for word in words.spelled().to_pylist()]
    assert [decoded[a:b] for a, b in pairwise(words.bounds)] == [
        split_into_words(text) for text in texts
    ]


def test_fingerprints_match_only_for_equal_sequences():
    fingerprints = sequence_fingerprints(
        Words(pa.array(["a b a b b a ab"])).fingerprints(), 2
    )
    first_seen = [fingerprints.tolist().index(value) for value in fingerprints.tolist()]
    assert first_seen == [0, 1, 0, 3, 1, 5]


@given(texts=TEXTS | st.just(EDGE_CASE_TEXTS))
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == [
        [*token_ids, 7] for token_ids in expected
    ]


def test_rejects_tokenizer_with_cross_word_context(byte_tokenizer, tmp_path):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(str(tmp_path / "stripping.json"))
    with pytest.raises(ValueError, match="one by one"):
        TextEncoder(str(tmp_path / "stripping.json"))


@pytest.mark.parametrize(("max_bytes", "computed"), [(1 << 20, 4), (0, 7)])
def test_word_cache_recomputes_only_after_eviction(max_bytes, computed):
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pc.binary_length(words)

    cache = WordCache(compute_lengths, max_bytes)
    for words in ([b"a", b"bb", b"a"], [b"ccc", b"a"], [], [b"bb", b"dddd", b"ccc"]):
        values, indices = cache.look_up(pa.array(words, pa.binary()))
        assert values.take(indices).to_pylist() == [len(word) for word in words]
    assert len(cache_misses) == computed


def test_row_slices_do_not_split_oversized_rows():
    slices = row_slices(np.array([0, 2, 4, 4, 20, 21]), 5)
    assert list(slices) == [slice(0, 3), slice(3, 4), slice(4, 5)]
