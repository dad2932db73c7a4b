"""One shard of a bigram model: a two-level Elias-Fano trie (Pibiri and Venturini, 2017)."""

import re
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

from hearthbook.llm.support import elias_fano
from hearthbook.llm.support.elias_fano import EliasFano

# Probabilities are stored as one-byte costs: -log10(p), quantised to this many steps per decade.
STEPS_PER_DECADE = 16


def quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Quantise probabilities to costs on a fixed scale, so scores do not depend on the sharding."""
    return (
        np.rint(-np.log10(probabilities) * STEPS_PER_DECADE)
        .clip(0, 255)
        .astype(np.uint8)
    )


@dataclass(frozen=True)
class Trie:
    """A trie with one entry per word in the first level and one per bigram in the second.

    ``counts`` (as prefix sums), ``pointers`` and ``successors`` are Elias-Fano encoded. A word's
    bigrams lie between its pointer and the next. Each is stored as its second word's index, plus
    one, plus the last value of the previous range, so the whole level is monotonically increasing.
    """

    words: np.ndarray
    counts: np.ndarray
    word_costs: np.ndarray
    backoff_costs: np.ndarray
    pointers: np.ndarray
    successors: np.ndarray
    bigram_costs: np.ndarray

    @staticmethod
    def build(
        words: np.ndarray,
        counts: np.ndarray,
        probabilities: np.ndarray,
        backoffs: np.ndarray,
        bigrams: tuple[np.ndarray, np.ndarray, np.ndarray],
    ) -> "Trie":
        """Build a trie from sorted words and sorted (first index, second index, probability) bigrams."""
        first, second, conditional_probs = bigrams
        pointers = np.searchsorted(first, np.arange(len(words) + 1))
        is_range_start = np.diff(first, prepend=-1) > 0
        gaps = np.where(is_range_start, second + 1, np.diff(second, prepend=0))
        return Trie(
            words=words,
            counts=elias_fano.encode(np.r_[0, np.cumsum(counts)]),
            word_costs=quantise_probabilities(probabilities),
            backoff_costs=quantise_probabilities(backoffs),
            pointers=elias_fano.encode(pointers),
            successors=elias_fano.encode(np.r_[0, np.cumsum(gaps)]),
            bigram_costs=quantise_probabilities(conditional_probs),
        )

    @staticmethod
    def open(uri: str) -> "Trie":
        """Memory-map a saved trie, or read its file if the file system does not support mapping."""
        file_system, path = _resolve_filesystem(uri)
        batch = pa.ipc.open_file(file_system.open_input_file(path)).get_batch(0)
        return Trie(*(column.values.to_numpy() for column in batch.columns))

    def save(self, uri: str) -> None:
        """Atomically write the trie as an uncompressed, aligned Arrow file."""
        file_system, path = _resolve_filesystem(uri)
        file_system.create_dir(path.rpartition("/")[0])
        batch = pa.record_batch({name: [array] for name, array in vars(self).items()})
        temp_path = f"{path}.{uuid4().hex}"
        with (
            file_system.open_output_stream(temp_path) as stream,
            pa.ipc.new_file(stream, batch.schema) as writer,
        ):
            writer.write_batch(batch)
        file_system.move(temp_path, path)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Return each word's index in the first level, or -1 if it is missing."""
        indices = np.searchsorted(self.words, words)
        return np.where(self.words.take(indices, mode="clip") == words, indices, -1)

    def count(self, indices: np.ndarray) -> np.ndarray:
        """Return the training corpus counts of the words at the given indices."""
        prefix_sums = EliasFano(self.counts)
        return prefix_sums[indices + 1] - prefix_sums[indices]

    def find_bigrams(
        self, contexts: np.ndarray, repeats: np.ndarray, next_words: np.ndarray
    ) -> np.ndarray:
        """Return each bigram's index in the second level, or -1 if it is missing.

        Uses a successor search from each context's base value. Words are given by index, and
        ``repeats`` holds the number of consecutive ``next_words`` that belong to each context.
        """
        pointers = EliasFano(self.pointers)
        successors = EliasFano(self.successors)
        base = np.repeat(successors[pointers[contexts]], repeats)
        end = np.repeat(pointers[contexts + 1], repeats)
        indices, is_match = successors.successor(base + next_words + 1)
        return np.where(
            is_match & (next_words >= 0) & (indices <= end), indices - 1, -1
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
