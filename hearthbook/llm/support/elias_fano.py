"""Elias-Fano encoding of sorted integers, with random access and search on the encoded data.

The low bits of each value are bit-packed. The high bits are unary-coded: the value at index ``i``
sets bit ``i + high`` of a bit vector, and cumulative counts per word support select queries (finding
the n-th one or zero). All operations are vectorised over arrays of queries.
"""

import numpy as np

from hearthbook.llm.support.ngrams import BITS_OF_BYTE

_ONE = np.uint64(1)

# Lookup table from a byte to the positions of its set bits, least significant first.
_SET_BIT_POSITIONS = np.argsort(1 - BITS_OF_BYTE, kind="stable").astype(np.uint8)


def encode(values: np.ndarray) -> np.ndarray:
    """Encode fewer than 2**30 non-negative, ascending values as one array of 64-bit words."""
    values, count = values.astype(np.uint64), len(values)
    max_value = int(values.max(initial=0))
    width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    indices = np.arange(count, dtype=np.uint64)

    lows = np.zeros(count * width // 64 + 2, np.uint64)
    low, (word, shift) = values & np.uint64(2**width - 1), np.divmod(
        indices * np.uint64(width), 64
    )
    np.add.at(lows, word, low << shift)
    np.add.at(lows, word + _ONE, low >> (64 - shift))

    bits = np.zeros(((max_value >> width) + count) // 64 * 64 + 128, bool)
    bits[(values >> np.uint64(width)) + indices] = True
    highs = np.packbits(bits, bitorder="little").view(np.uint64)
    popcounts = np.bitwise_count(highs).astype(np.uint32)
    rank_tables = [
        np.cumsum(counts, dtype=np.uint32) - counts
        for counts in (popcounts, 64 - popcounts)
    ]
    header = np.array([count, max_value, width, len(highs)], np.uint64)
    return np.concatenate(
        [header, highs, np.concatenate(rank_tables).view(np.uint64), lows]
    )


class EliasFano:
    """A zero-copy view of the output of ``encode``, which may be memory-mapped."""

    def __init__(self, encoded: np.ndarray):
        self._count, self._top, self._width, num_words = map(int, encoded[:4])
        self._highs, rank_tables, self._lows = np.split(
            encoded[4:], [num_words, 2 * num_words]
        )
        self._ones_before, self._zeros_before = np.split(rank_tables.view(np.uint32), 2)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        high = self._select(positions, ones=True) - positions
        return high << self._width | self._low(positions)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first entry >= each value, and whether it is an exact match."""
        values = np.minimum(values, self._top + 1)
        high = values >> self._width
        low = values & (2**self._width - 1)
        # Entries with the same high bits form a run of ones between two consecutive zeros.
        end = self._select(high, ones=False) - high
        start = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), ones=False) - high + 1, 0
        )
        stop = end.copy()
        pending = np.flatnonzero(start < end)
        while len(pending):
            lower, upper = start[pending], stop[pending]
            middle = (lower + upper) >> 1
            is_below = self._low(middle) < low[pending]
            start[pending] = lower = np.where(is_below, middle + 1, lower)
            stop[pending] = upper = np.where(is_below, upper, middle)
            pending = pending[lower < upper]
        return start, (start < end) & (self._low(start) == low)

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offset = positions * self._width
        word = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        combined = self._lows.take(word) >> shift | self._lows.take(word + 1) << (
            64 - shift
        )
        return combined.view(np.int64) & (2**self._width - 1)

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the bit positions of the n-th ones or zeros, searching by word, then by byte."""
        rank_table = self._ones_before if ones else self._zeros_before
        word = np.searchsorted(rank_table, ranks.astype(np.uint32), side="right") - 1
        bits = self._highs.take(word) if ones else ~self._highs.take(word)
        remaining = (ranks - rank_table.take(word)).astype(np.uint8)
        bit_offset = np.zeros(len(word), np.uint8)
        for dtype in (np.uint32, np.uint16, np.uint8):
            popcount = np.bitwise_count(bits.astype(dtype))
            in_upper_half = (remaining >= popcount).view(np.uint8)
            shift = in_upper_half * np.uint8(np.iinfo(dtype).bits)
            bits = (bits >> shift).astype(dtype)
            remaining = remaining - in_upper_half * popcount
            bit_offset = bit_offset + shift
        return (word << 6) + (bit_offset + _SET_BIT_POSITIONS[bits, remaining])
