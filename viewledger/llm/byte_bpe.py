"""Byte-level BPE encoding with character offsets, and decoding of token ids.

A byte-level vocabulary maps each byte to one printable character. Inverting that mapping gives the
bytes of every token, which determine both the offsets and the decoded text. No shuffle is needed.
Each input row, even a duplicate, yields one output row. Added columns replace any of the same name.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.arrays import lengths_to_bounds, from_binary, to_binary
from viewledger.llm.frames import valid_text, with_computed_columns
from viewledger.llm.tokenizing import ID_TYPE, TextEncoder

# Bytes that a byte-level vocabulary maps to themselves: the visible Latin-1 characters.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each `text` in full, adding the token `ids` and their `offsets`.

    `offsets` is packed like `ids`, with an inclusive start and an exclusive end per token, in code
    points. If a character is split across tokens, each of their spans includes it. Null and empty
    texts have no ids, and special token strings are treated as ordinary text.
    """
    codec = ByteCodec(tokenizer_file).shared(documents.sparkSession)
    schema = "ids binary, offsets binary"
    return with_computed_columns(
        documents, valid_text(), lambda texts: codec.value.locate(texts), schema
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `ids`, adding the exact bytes as `decoded` and the string as `decoded_text`.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    A character truncated at either end, as in a packed segment, becomes U+FFFD in the text, as
    does an unknown id. Null `ids` are treated as empty.
    """
    codec = ByteCodec(tokenizer_file).shared(df.sparkSession)
    return _with_decoded_text(
        with_computed_columns(
            df, F.col("ids"), lambda ids: [codec.value.decode(ids)], "decoded binary"
        )
    )


def round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return the result of `encode` then `decode`, using one Python worker per task instead of two."""
    codec = ByteCodec(tokenizer_file).shared(documents.sparkSession)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = codec.value.locate(texts)
        return [ids, offsets, codec.value.decode(ids)]

    schema = "ids binary, offsets binary, decoded binary"
    return _with_decoded_text(
        with_computed_columns(documents, valid_text(), encode_and_decode, schema)
    )


def bytes_by_character() -> dict[str, int]:
    """Map each vocabulary character to its byte. Non-printable bytes are numbered from U+0100."""
    non_printable = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    remapped = {chr(0x100 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in _VISIBLE_BYTES} | remapped


class ByteCodec(TextEncoder):
    """Encodes and decodes Arrow arrays with a byte-level vocabulary."""

    def __init__(self, path: str):
        super().__init__(path, plain_specials=True)
        sample = "Any  Text,\n€"
        if (
            self.decode(to_binary(*self.encode(pa.array([sample]))))[0].as_py()
            != sample.encode()
        ):
            raise ValueError(f"the tokenizer in {path} doesn't keep every byte")

    def locate(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the packed token ids and packed character offsets for each text."""
        ids, bounds = self.encode(texts)
        data, text_bounds = from_binary(texts)
        char_offsets = lengths_to_bounds((data & 0xC0) != 0x80).astype(ID_TYPE)
        token_lengths = np.diff(from_binary(self._token_bytes)[1])
        token_bounds = lengths_to_bounds(token_lengths[ids])
        text_starts = np.repeat(char_offsets[text_bounds[:-1]], np.diff(bounds))
        offsets = np.empty((len(ids), 2), ID_TYPE)
        offsets[:, 0] = char_offsets[token_bounds[:-1] + 1] - 1 - text_starts
        offsets[:, 1] = char_offsets[token_bounds[1:]] - text_starts
        return to_binary(ids, bounds), to_binary(offsets.ravel(), 2 * bounds)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""
        ids, bounds = from_binary(packed_ids, ID_TYPE)
        unknown_id = len(self._token_bytes) - 1
        data, token_bounds = from_binary(
            self._token_bytes.take(np.minimum(ids, unknown_id))
        )
        return to_binary(data, token_bounds[bounds])

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes. The last entry is the fallback for unknown ids."""
        char_to_byte = bytes_by_character()
        vocabulary = self.tokenizer.get_vocab()
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        token_bytes = ["�".encode()] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = (
                token.encode()
                if token_id in added_tokens
                else bytes(map(char_to_byte.get, token))
            )
        return pa.array(token_bytes, pa.binary())


def _with_decoded_text(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )
