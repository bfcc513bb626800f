"""Elias-Fano lists: ascending integers in about two bits each above their low bits.

Each number is split.  Its low bits are stored as they are; its high part is
stored in unary, as the gap to the one before.  ``select`` finds the i-th
number from a directory of every ``STEP``-th set bit, without unpacking the
rest.
"""

from __future__ import annotations

import struct

import numpy as np

STEP = 256
_HEADER = struct.Struct("<QQBQ")  # numbers, smallest, low bits, bytes of the unary part


def pack(values: np.ndarray) -> bytes:
    """Pack ascending integers (repeats allowed)."""
    values = np.asarray(values, np.int64)
    n = len(values)
    if not n:
        return _HEADER.pack(0, 0, 0, 0)
    base = int(values[0])
    v = (values - base).astype(np.uint64)
    low_bits = max(0, (int(v[-1]) // n).bit_length() - 1)
    ones = (v >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    unary = np.zeros(int(ones[-1]) + 1, np.uint8)
    unary[ones] = 1
    low = (v[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    unary = np.packbits(unary, bitorder="little").tobytes()
    return b"".join([_HEADER.pack(n, base & (1 << 64) - 1, low_bits, len(unary)),
                     ones[::STEP].astype("<u4").tobytes(), unary,
                     np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes()])


class Packed:
    """A view of packed numbers."""

    def __init__(self, data: bytes):
        self.n, base, self.low_bits, size = _HEADER.unpack_from(data)
        self.base = base - (1 << 64) if base >> 63 else base
        at = _HEADER.size
        marks = -(-self.n // STEP)
        self.marks = np.frombuffer(data, "<u4", marks, at)
        at += 4 * marks
        self.unary = np.frombuffer(data, np.uint8, size, at)
        self.low = np.frombuffer(data, np.uint8, -(-self.n * self.low_bits // 8), at + size)

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """The i-th number, from 0."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        mark = int(self.marks[i // STEP])
        end = int(self.marks[i // STEP + 1]) if i // STEP + 1 < len(self.marks) else 8 * len(self.unary)
        bits = np.unpackbits(self.unary[mark // 8:end // 8 + 1], bitorder="little")
        bits[:mark % 8] = 0
        high = mark // 8 * 8 + int(np.flatnonzero(bits)[i % STEP]) - i
        first = i * self.low_bits
        word = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8].tobytes(), "little")
        return self.base + (high << self.low_bits | word >> first % 8 & (1 << self.low_bits) - 1)

    def numbers(self) -> np.ndarray:
        """All numbers at once."""
        high = np.flatnonzero(np.unpackbits(self.unary, bitorder="little")) - np.arange(self.n)
        low = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little")
        low = low.reshape(self.n, self.low_bits).astype(np.int64) @ (
            1 << np.arange(self.low_bits, dtype=np.int64))
        return self.base + (high << self.low_bits) + low
