"""Elias-Fano encoding of a non-decreasing sequence, with vectorised lookups directly on the encoded data.

Each value uses about log2(max value / count) low bits, plus two bits for its unary-coded high part.
See Vigna, "Quasi-Succinct Indices" (WSDM 2013).
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

# The low bits of a value must fit in one eight-byte read at any bit offset.
_MAX_LOW_BITS = 56


def _count_low_words(count: int, width: int) -> int:
    return count * width // 64 + 2


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a sequence as 64-bit words: the count, the low-bit width, the packed low bits and the unary high bits."""
    values, count = values.astype(np.uint64, copy=False), len(values)
    max_value = int(values.max(initial=0))
    width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_LOW_BITS)

    bit_offsets = np.arange(count) * width
    lows = values & ((1 << width) - 1)
    shift = (bit_offsets & 63).view(np.uint64)
    low_words = np.zeros(_count_low_words(count, width), np.uint64)
    np.add.at(low_words, bit_offsets >> 6, lows << shift)
    np.add.at(low_words, (bit_offsets >> 6) + 1, lows >> 1 >> (63 - shift))

    unary = np.zeros(((count + (max_value >> width)) // 64 + 2) * 64, bool)
    unary[(values >> width).view(np.int64) + np.arange(count)] = True
    high_words = np.packbits(unary, bitorder="little").view(np.uint64)
    return np.concatenate([np.array([count, width], np.uint64), low_words, high_words])


class EliasFano:
    """A zero-copy view of encoded words, e.g. from a memory-mapped file. Only the high bits get lookup tables."""

    def __init__(self, words: np.ndarray) -> None:
        self.count, self._width = words[:2].tolist()
        lows_end = 2 + _count_low_words(self.count, self._width)
        self._lows = np.ndarray(
            8 * (lows_end - 2) - 7, "<u8", words[2:lows_end], strides=1
        )
        self._unary = words[lows_end:].view(np.uint8)

    def _others_before(self, bit: int) -> np.ndarray:
        positions = np.flatnonzero(np.unpackbits(self._unary, bitorder="little") == bit)
        return positions - np.arange(len(positions))

    @cached_property
    def _highs(self) -> np.ndarray:
        return self._others_before(1).view(np.uint64)

    @cached_property
    def _first_with_high(self) -> np.ndarray:
        return np.append(0, self._others_before(0))

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return self._lows[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64) & (
            (1 << self._width) - 1
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._highs[positions] << self._width | self._low(positions)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Return the position of the first element greater than or equal to each value, or `count` if there is none."""
        highs = np.minimum(values >> self._width, len(self._first_with_high) - 2).view(
            np.int64
        )
        lows = values & ((1 << self._width) - 1)
        starts = self._first_with_high[highs]
        ends = self._first_with_high[highs + 1]
        active = np.flatnonzero(starts < ends)
        while len(active):
            left, right = starts[active], ends[active]
            middle = (left + right) >> 1
            is_below = self._low(middle) < lows[active]
            starts[active] = left = np.where(is_below, middle + 1, left)
            ends[active] = right = np.where(is_below, right, middle)
            active = active[left < right]
        return starts
