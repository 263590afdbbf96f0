"""Tokenizer fixtures backed by the vocabulary files in TOKENIZER_DIR."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from viewledger.llm import queries
from viewledger.llm.tokenizing import vocabulary_file


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return vocabulary_file(queries.WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return vocabulary_file(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_ids(word_tokenizer):
    """Return a reference encoder that calls `tokenizers` directly on the full text."""
    tokenizer = Tokenizer.from_file(word_tokenizer)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
