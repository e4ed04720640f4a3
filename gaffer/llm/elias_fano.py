"""Ascending whole numbers in little more than two bits each, readable at any place.

The high bits of a number are written in unary, its low bits as they are. A
small table of 32-bit positions, one for every ``SAMPLE`` numbers, tells where
to start when number ``i`` is asked for, so no 64-bit table is kept.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE = 256
#: Numbers whose low bits are packed at once; a multiple of 8, so that every pack fills whole bytes.
_PACKED = 1 << 14
_HEAD = struct.Struct("<QBQQ")


@dataclass
class EliasFano:
    """``size`` numbers with ``width`` low bits each."""

    size: int
    width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode numbers of at least 0 in ascending order; repeats are allowed."""
        values = np.asarray(values, np.uint64)
        size = len(values)
        width = max(0, (int(values[-1]) // size).bit_length() - 1) if size else 0
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(size)
        bits = np.zeros(int(ones[-1]) + 1 if size else 0, np.uint8)
        bits[ones] = 1
        places = np.arange(width, dtype=np.uint64)
        packs = [
            np.packbits((values[k : k + _PACKED, None] >> places & np.uint64(1)).astype(np.uint8), bitorder="little")
            for k in range(0, size, _PACKED)
        ]
        low = np.concatenate(packs) if packs else np.zeros(0, np.uint8)
        return cls(size, width, low, np.packbits(bits, bitorder="little"), ones[::SAMPLE].astype(np.uint32))

    def select(self, first: int, stop: int) -> np.ndarray:
        """Numbers ``first`` to ``stop`` (left out), as 64-bit integers."""
        stop = min(stop, self.size)
        if first >= stop:
            return np.zeros(0, np.int64)
        sample, after = first // SAMPLE, -(-stop // SAMPLE)
        begin = int(self.samples[sample])
        end = int(self.samples[after]) if after < len(self.samples) else 8 * len(self.high)
        bits = np.unpackbits(self.high[begin // 8 : -(-end // 8)], bitorder="little")
        ones = np.flatnonzero(bits[begin % 8 :])[first - sample * SAMPLE : stop - sample * SAMPLE]
        high = ones + begin - np.arange(first, stop)
        if not self.width:
            return high
        start = first * self.width
        bits = np.unpackbits(self.low[start // 8 : -(-stop * self.width // 8)], bitorder="little")
        bits = bits[start % 8 :][: (stop - first) * self.width].reshape(-1, self.width)
        low = np.zeros(stop - first, np.int64)
        for place in range(self.width):
            low |= bits[:, place].astype(np.int64) << place
        return high << self.width | low

    def below(self, value: int) -> int:
        """How many numbers are less than ``value``."""
        first, stop = 0, self.size
        while first < stop:
            middle = (first + stop) // 2
            if self.select(middle, middle + 1)[0] < value:
                first = middle + 1
            else:
                stop = middle
        return first

    def to_bytes(self) -> bytes:
        head = _HEAD.pack(self.size, self.width, len(self.low), len(self.high))
        return head + self.samples.astype("<u4").tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[EliasFano, bytes]:
        """The numbers at the start of ``data``, and the bytes after them."""
        size, width, low, high = _HEAD.unpack_from(data)
        a = _HEAD.size + 4 * -(-size // SAMPLE)
        b, c = a + low, a + low + high
        numbers = np.frombuffer(data, np.uint8)
        return cls(size, width, numbers[a:b], numbers[b:c], np.frombuffer(data[_HEAD.size : a], "<u4")), data[c:]
