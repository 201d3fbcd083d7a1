"""Elias-Fano encoding of a non-decreasing sequence, with vectorized queries on the encoded data."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rankloom.llm.arrays import lengths_to_offsets, sliding_view

# Lookup table for the position of the k-th set bit in each byte value.
SET_BIT_POSITIONS = (
    np.argsort(1 - (np.arange(256)[:, None] >> np.arange(8) & 1), kind="stable")
    .astype(np.uint8)
    .ravel()
)


class EliasFano(NamedTuple):
    """A sequence with each value's low ``width`` bits packed in ``lows`` and its high bits unary-coded in ``highs``.

    ``ones`` and ``zeros`` are cumulative bit counts before each 64-bit word of the bit vector ``highs``. All fields
    are flat arrays, so they can be views of a memory-mapped file.
    """

    width: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty array of non-negative values sorted in ascending order."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        low_bits = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :width]
        lows = np.append(
            np.packbits(low_bits, bitorder="little"), np.zeros(8, np.uint8)
        )

        bit_positions = (values >> width) + np.arange(len(values))
        unary = np.zeros((bit_positions[-1] // 64 + 2) * 64, bool)
        unary[bit_positions] = True
        highs = np.packbits(unary, bitorder="little").view("<u8")
        ones, zeros = (
            lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            for words in (highs, ~highs)
        )
        return cls(np.array([width]), lows, highs, ones, zeros)

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return (self._select(indices, True) - indices) << self.width[0] | self._low(
            indices
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether that value is an exact match."""
        high = np.minimum(targets >> self.width[0], self.zeros[-1] - 1)
        low = targets & ((1 << self.width[0]) - 1)
        # Values with the same high bits lie between two consecutive zeros of the bit vector.
        start = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), False) - high + 1, 0
        )
        stop = self._select(high, False) - high

        active_rows = np.flatnonzero(start < stop)
        left = start[active_rows]
        right = stop[active_rows]
        while len(active_rows):
            middle = (left + right) >> 1
            below_target = self._low(middle) < low[active_rows]
            left = np.where(below_target, middle + 1, left)
            right = np.where(below_target, right, middle)
            start[active_rows] = left
            unresolved = np.flatnonzero(left < right)
            active_rows = active_rows[unresolved]
            left = left[unresolved]
            right = right[unresolved]
        return start, (start < stop) & (self._low(start) == low)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width[0]
        return sliding_view(self.lows, "<i8")[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self.width[0]) - 1
        )

    def _select(self, ranks: np.ndarray, bit: bool) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` in the bit vector, for each zero-based rank k."""
        prefix_counts = self.ones if bit else self.zeros
        word_index = (
            np.searchsorted(prefix_counts, ranks.astype(np.int32), side="right") - 1
        )
        words = self.highs[word_index] if bit else ~self.highs[word_index]
        ranks, offsets = (ranks - prefix_counts[word_index]).astype(np.uint8), np.zeros(
            len(ranks), np.uint8
        )
        for half_width in (32, 16, 8):
            lower_popcount = np.bitwise_count(
                words >> offsets & ((1 << half_width) - 1)
            )
            in_upper_half = (ranks >= lower_popcount).view(np.uint8)
            ranks -= in_upper_half * lower_popcount
            offsets += in_upper_half * half_width
        return (
            64 * word_index
            + offsets
            + SET_BIT_POSITIONS[((words >> offsets & 255) << 3).view(np.int64) + ranks]
        )
