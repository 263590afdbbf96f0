"""Elias-Fano encoding of an ascending sequence, with random access.

`n` integers up to `u` take about `2 + log2(u / n)` bits each. The low bits of all values are packed
contiguously. The high part `h` of element `i` is stored by setting bit `h + i` of a bit vector, so
decoding it uses `select(i)`: the position of the set bit preceded by `i` other set bits.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Element count, low bits per element, and number of blocks in the bit vector.
_HEADER = struct.Struct("<IBI")
_BLOCK_BITS = 256
_COUNT_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class EliasFano:
    """An encoded non-decreasing sequence of fewer than 2**32 unsigned 64-bit integers.

    `ones_before` is the rank index for `select`: the number of set bits before each block of `high`.
    """

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode `values`."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must be in ascending order")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        all_bits = _unpacked(values.astype("<u8").view(np.uint8).reshape(count, 8))
        num_blocks = ((max_value >> low_bits) + count) // _BLOCK_BITS + 1
        set_bit_positions = (values >> low_bits).astype(np.int64) + np.arange(count)
        bit_vector = np.zeros(num_blocks * _BLOCK_BITS, np.uint8)
        bit_vector[set_bit_positions] = 1
        return cls(
            count,
            low_bits,
            np.packbits(all_bits[:, :low_bits], bitorder="little"),
            np.packbits(bit_vector, bitorder="little").reshape(num_blocks, -1),
            np.searchsorted(
                set_bit_positions, np.arange(num_blocks) * _BLOCK_BITS
            ).astype(_COUNT_TYPE),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialize the output of `to_bytes` from `stream` without consuming any further bytes."""
        count, low_bits, num_blocks = _HEADER.unpack(stream.read(_HEADER.size))
        low = np.frombuffer(stream.read(-(-count * low_bits // 8)), np.uint8)
        high = np.frombuffer(stream.read(num_blocks * _BLOCK_BITS // 8), np.uint8)
        ones_before = np.frombuffer(
            stream.read(num_blocks * _COUNT_TYPE.itemsize), _COUNT_TYPE
        )
        return cls(count, low_bits, low, high.reshape(num_blocks, -1), ones_before)

    def to_bytes(self) -> bytes:
        """Serialize the header, the low bits, the bit vector and its rank index."""
        header = _HEADER.pack(self.count, self.low_bits, len(self.high))
        return (
            header
            + self.low.tobytes()
            + self.high.tobytes()
            + self.ones_before.tobytes()
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the elements at `indices` without decoding the rest."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"there are {self.count} elements")
        bit_positions = indices[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (self.low[bit_positions >> 3] >> (bit_positions & 7)) & 1
        low = (bits << np.arange(self.low_bits)).sum(axis=1).astype(np.uint64)
        return (
            (self._select(indices) - indices).astype(np.uint64) << self.low_bits
        ) | low

    def _select(self, indices: np.ndarray) -> np.ndarray:
        block_indices = (
            np.searchsorted(self.ones_before, indices.astype(_COUNT_TYPE), "right") - 1
        )
        cumulative_ones = _unpacked(self.high[block_indices]).cumsum(
            axis=1, dtype=np.int16
        )
        rank_in_block = indices - self.ones_before[block_indices]
        return block_indices * _BLOCK_BITS + (
            cumulative_ones <= rank_in_block[:, None]
        ).sum(axis=1)


def _unpacked(packed_rows: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed_rows, axis=1, bitorder="little")
