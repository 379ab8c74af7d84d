"""Elias-Fano coding of non-decreasing numbers, with direct access to each of them.

A number is cut into a few low bits, stored as they are, and the rest, stored in unary:
the i-th number sets bit (number >> low_bits) + i. That takes about 2 + log2(largest / count)
bits for each number. The place of every STEP-th set bit is stored as well, in 32 bits, so one number is
found by looking at the bits between two such places.
"""

from __future__ import annotations

import struct
import sys

import numpy as np

from spendlake.session import ship_by_value

STEP = 256
_HEAD = "<IBI"


def encode(numbers: np.ndarray) -> bytes:
    """Code fewer than 2**31 non-negative numbers, none smaller than the one before it."""
    numbers = np.asarray(numbers, dtype=np.uint64)
    count = len(numbers)
    if not count:
        return struct.pack(_HEAD, 0, 0, 0)
    low_bits = max(0, (int(numbers[-1]) // count).bit_length() - 1)
    low = np.empty((count, low_bits), dtype=np.uint8)
    for bit in range(low_bits):
        low[:, bit] = (numbers >> np.uint64(bit)) & np.uint64(1)
    places = (numbers >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    high = np.zeros(int(places[-1]) + 1, dtype=np.uint8)
    high[places] = 1
    packed = np.packbits(high, bitorder="little").tobytes()
    head = struct.pack(_HEAD, count, low_bits, len(packed))
    return b"".join([head, np.packbits(low.ravel(), bitorder="little").tobytes(), packed, places[::STEP].astype("<u4").tobytes()])


class Numbers:
    """Reads coded numbers, one at a time or all at once."""

    def __init__(self, data: bytes) -> None:
        self.count, self.low_bits, n_high = struct.unpack_from(_HEAD, data)
        n_low = -(-self.count * self.low_bits // 8)
        self._low = np.frombuffer(data, np.uint8, n_low, struct.calcsize(_HEAD))
        self._high = np.frombuffer(data, np.uint8, n_high, struct.calcsize(_HEAD) + n_low)
        self._places = np.frombuffer(data, "<u4", -(-self.count // STEP), struct.calcsize(_HEAD) + n_low + n_high)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        start = int(self._places[i // STEP])
        end = int(self._places[i // STEP + 1]) if i // STEP + 1 < len(self._places) else 8 * len(self._high)
        ones = np.flatnonzero(np.unpackbits(self._high[start // 8 : end // 8 + 1], bitorder="little")) + start // 8 * 8
        place = int(ones[np.searchsorted(ones, start) + i % STEP])
        first = i * self.low_bits
        low = int.from_bytes(self._low[first // 8 : -(-(first + self.low_bits) // 8)].tobytes(), "little") >> first % 8
        return ((place - i) << self.low_bits) | (low & ((1 << self.low_bits) - 1))

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        numbers = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        low = np.unpackbits(self._low, count=self.count * self.low_bits, bitorder="little").reshape(self.count, self.low_bits)
        for bit in range(self.low_bits):
            numbers |= low[:, bit].astype(np.uint64) << np.uint64(bit)
        return numbers


ship_by_value(sys.modules[__name__])
