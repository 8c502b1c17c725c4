"""Elias-Fano coding of a non-decreasing sequence of integers.

n values up to u take about 2 + log2(u / n) bits each.  The low bits of every
value are stored as they are; the high parts are stored as a bit vector in
which value i sets bit ``high + i``.  Value i is found by selecting the i-th
set bit, with one 32-bit count per block of the bit vector to find its block.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK_BYTES = 64
_HEADER = struct.Struct("<QBQQ")  # values, low width, base, bytes of the high bit vector


def encode(values: np.ndarray) -> bytes:
    """Code non-decreasing integers of any signed 64-bit range."""
    values = np.asarray(values, np.int64)
    n = len(values)
    if n == 0:
        return _HEADER.pack(0, 0, 0, 0)
    gaps = values.view(np.uint64) - values[:1].view(np.uint64)
    width = max(0, (int(gaps[-1]) // n).bit_length() - 1)
    bits = np.empty((n, width), np.uint8)
    for i in range(width):
        bits[:, i] = gaps >> np.uint64(i) & np.uint64(1)
    low = np.packbits(bits.ravel(), bitorder="little").tobytes()
    where = (gaps >> np.uint64(width)).astype(np.int64) + np.arange(n)
    high = np.zeros(-(-(int(where[-1]) + 1) // (8 * BLOCK_BYTES)) * BLOCK_BYTES, np.uint8)
    np.bitwise_or.at(high, where >> 3, (1 << (where & 7)).astype(np.uint8))
    return _HEADER.pack(n, width, int(values[:1].view(np.uint64)[0]), len(high)) + low + high.tobytes()


class EliasFano:
    """Random access to a coded sequence; ``select`` takes any array of positions."""

    def __init__(self, data: bytes):
        self.size, self.width, self.base, high = _HEADER.unpack_from(data)
        low = -(-self.size * self.width // 8)
        self.low = np.frombuffer(data, np.uint8, low, _HEADER.size)
        self.high = np.frombuffer(data, np.uint8, high, _HEADER.size + low).reshape(-1, BLOCK_BYTES)
        self.ends = np.cumsum(np.bitwise_count(self.high).sum(axis=1, dtype=np.uint32), dtype=np.uint32)

    def __len__(self) -> int:
        return self.size

    def select(self, positions) -> np.ndarray:
        """The values at ``positions``, as signed 64-bit integers."""
        i = np.asarray(positions, np.int64)
        if not len(i):
            return np.empty(0, np.int64)
        block = np.searchsorted(self.ends, i, side="right")
        used, which = np.unique(block, return_inverse=True)
        before = np.where(used > 0, self.ends[used - 1], 0).astype(np.int64)
        ones = np.flatnonzero(np.unpackbits(self.high[used], axis=1, bitorder="little").ravel())
        first = np.searchsorted(ones, np.arange(len(used)) * 8 * BLOCK_BYTES)
        bit = ones[first[which] + i - before[which]] - which * 8 * BLOCK_BYTES + block * 8 * BLOCK_BYTES
        value = (bit - i).astype(np.uint64) << np.uint64(self.width)
        for k in range(self.width):
            at = i * self.width + k
            value |= (self.low[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(np.uint64) << np.uint64(k)
        return (value + np.uint64(self.base)).view(np.int64)
