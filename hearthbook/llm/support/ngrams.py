"""Hashed words and byte n-grams of many texts at once, for use inside tasks."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio. Multiplying by it mixes every bit into the top ones.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# The few words with more bytes than this are hashed one by one.
_SHORT_WORD_BYTES = 24

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# For each byte, its eight bits from the lowest up.
BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


class RaggedArray(NamedTuple):
    """The values of several texts, one text after the other, and how many each text has."""

    values: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """For each value, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def starts(self) -> np.ndarray:
        """Where the values of each text begin."""
        return np.cumsum(self.counts) - self.counts

    def split(self) -> list[np.ndarray]:
        """One array per text."""
        return np.split(self.values, self.starts()[1:])

    def sums(self) -> np.ndarray:
        """The sum of each text's values, 0 for a text without any."""
        sums = np.zeros(len(self.counts))
        filled = self.counts > 0
        sums[filled] = np.add.reduceat(
            self.values, self.starts()[filled], dtype=np.float64
        )
        return sums


def chunk_texts(texts: pa.Array, chunk_bytes: int = 2**18) -> Iterator[list[bytes]]:
    """The texts in UTF-8, about ``chunk_bytes`` at a time. Null is empty, and no text is cut."""
    encoded = texts.fill_null("").cast(pa.large_binary())
    sizes = pc.binary_length(encoded).to_numpy() + 1
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(encoded)]):
        yield encoded[start:end].to_pylist()


def hash_words(texts: Sequence[bytes]) -> RaggedArray:
    """A 64-bit hash of every word. All words are hashed together, eight bytes at a time."""
    padded, windows, sizes = _concat_texts(texts)
    codes = np.frombuffer(padded, np.uint8)
    is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts
    hashes, unfinished = lengths.view(np.uint64) * _GOLDEN_RATIO_64, slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        own_bytes = _LOW_BYTE_MASKS.take(lengths[unfinished] - offset, mode="clip")
        part = windows[starts[unfinished] + offset] & own_bytes
        hashes[unfinished] = _mix_bits(hashes[unfinished] ^ part)
        unfinished = np.flatnonzero(lengths > offset + 8)
    hashes[unfinished] = [
        xxh3_64_intdigest(padded[starts[at] : ends[at]]) for at in unfinished
    ]
    return RaggedArray(
        hashes, np.diff(np.searchsorted(starts, np.cumsum(sizes)), prepend=0)
    )


def byte_ngrams(texts: Sequence[bytes], length: int) -> RaggedArray:
    """Every run of ``length`` bytes, at most 7, as a number. A space stands at each end of a text.

    The length is part of the number, so n-grams of different lengths never coincide.
    """
    _, windows, sizes = _concat_texts(texts)
    counts = np.maximum(sizes - length + 1, 0)
    starts = np.cumsum(sizes) - sizes
    grams = np.concatenate(
        [windows[at : at + count] for at, count in zip(starts, counts)]
    )
    grams &= np.uint64(256**length - 1)
    grams |= np.uint64(length << 56)
    return RaggedArray(grams, counts)


def hash_to_slots(values: np.ndarray, bits: int, variant: int = 0) -> np.ndarray:
    """Positions in a table of ``2**bits`` entries. Each ``variant`` is another hash function."""
    multiplier = np.uint64(pow(int(_GOLDEN_RATIO_64), 2 * variant + 1, 2**64))
    mixed = values * multiplier
    mixed >>= np.uint64(64 - bits)
    return mixed.view(np.int64)


def _concat_texts(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts in a row, each between spaces; the eight bytes from each place on; their sizes."""
    padded = b" %b%b" % (b"  ".join(texts), b" " * 9)
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    return padded, windows, np.array([len(text) + 2 for text in texts])


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping, in place, in which every bit depends on all the others."""
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= _GOLDEN_RATIO_64
    return values
