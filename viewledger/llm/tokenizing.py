"""Encode full texts as token ids using a tokenizer file from the `tokenizers` library.

DataFrames store each row's ids as one binary value of little-endian unsigned 32-bit integers. Use
`numpy.frombuffer(ids, ID_TYPE)` for a zero-copy read.
"""

from __future__ import annotations

import os
from functools import cached_property, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from viewledger.llm.arrays import ArrowColumn
from viewledger.llm.words import WordCache, split_keeping_whitespace
from viewledger.sources.shipping import distribute_package

ID_TYPE = np.dtype("<u4")

# Vocabularies are broadcast to every executor, so larger files are rejected.
MAX_VOCABULARY_BYTES = 64 << 20

# Uncached words are joined with this separator token and encoded in batches, which halves the
# cost. It can't occur inside a word, since words end at whitespace.
_SEPARATOR = "\x00 \x01"
_WORDS_PER_CALL = 128

_PROBE_TEXT = "It's 1984:  a Café,\n\n\tone line\nof the   end. \n"


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path to `name` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory, name))


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file, raising `ValueError` if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_text(encoding="utf-8")


class TextEncoder:
    """Caching tokenizer wrapper that produces the same ids but encodes each distinct word once.

    Tokenizers whose tokens can span a word and its trailing whitespace are rejected. If
    `plain_specials` is set, special token strings are encoded as ordinary text.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        self._definition = read_vocabulary(path)
        self._plain_specials = plain_specials
        probe_ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        if (
            probe_ids.tolist()
            != self.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(f"the tokenizer in {path} doesn't encode words one by one")

    def __getstate__(self) -> dict:
        return {
            "_definition": self._definition,
            "_plain_specials": self._plain_specials,
        }

    def shared(self, spark: SparkSession) -> Broadcast:
        """Broadcast the encoder. Each Python worker reuses its copy's word cache across tasks."""
        distribute_package(spark)
        return spark.sparkContext.broadcast(self)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying `tokenizers.Tokenizer`."""
        return self._load()

    def encode(
        self, texts: ArrowColumn, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text bounds.

        Null is treated as empty text. If given, `end_id` is appended to every text.
        """
        words, word_bounds = split_keeping_whitespace(texts)
        distinct_word_ids, indices = self._memo.look_up(words)
        word_ids = distinct_word_ids.take(indices)
        ids = word_ids.values.to_numpy().astype(ID_TYPE, copy=False)
        bounds = word_ids.offsets.to_numpy()[word_bounds].astype(np.int64)
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    @cached_property
    def _memo(self) -> WordCache:
        word_tokenizer = self._load()
        word_tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        return WordCache(partial(_encode_words, word_tokenizer))

    def _load(self) -> Tokenizer:
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer


def _encode_words(word_tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return each word's ids. `tokenizers` encodes text between added tokens independently."""
    id_chunks = [np.empty(0, ID_TYPE)]
    for batch in batched(
        words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
    ):
        text = _SEPARATOR.join([*batch, ""])
        [encoding] = word_tokenizer.encode_batch_fast([text], add_special_tokens=False)
        id_chunks.append(np.array(encoding.ids, ID_TYPE))
    ids = np.concatenate(id_chunks)
    ends = np.flatnonzero(ids == word_tokenizer.token_to_id(_SEPARATOR))
    return pa.ListArray.from_arrays(
        np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
    )
