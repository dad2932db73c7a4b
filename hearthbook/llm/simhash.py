"""Near-duplicate detection with SimHash (Charikar, 2002) and block matching (Manku et al., 2007).

Each fingerprint is split into more blocks than the maximum Hamming distance, so by the pigeonhole
principle near duplicates match exactly on some blocks. Fingerprints are bucketed by those blocks
and candidate pairs are verified by Hamming distance, with no false negatives. Fingerprints are
deduplicated first, skewed buckets are split into tiles, and tasks emit a spanning forest instead of
all matching pairs.

Null or blank text has fingerprint zero and is matched like any other. Texts are never truncated.
Every input row gets a result, including duplicates. A null id is never the id of a component that
has a non-null one. Empty input gives empty output. Other columns have no effect, whatever their
names.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hearthbook.functions.in_task import label_components
from hearthbook.llm.support import bloom
from hearthbook.llm.support.ngrams import BITS_OF_BYTE, RaggedArray, chunk_texts
from hearthbook.llm.support.text import document_key
from hearthbook.llm.support.tiles import assign_tiles, with_component_stats
from hearthbook.operators.components import with_component
from hearthbook.operators.groups import first_per_group
from hearthbook.operators.joins import join_dimension
from hearthbook.sources.folders import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
PIECE_SIZE = 512

_HASH_SEED = 42
_TILE_KEY = ["choice", "blocks", "low", "high"]

# Above this many unrelated fingerprints per bucket, more blocks are cheaper than more comparisons.
_TARGET_BUCKET_SIZE = 128


def fingerprint(text_col: Column | str, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are
    ASCII-lowercased word n-grams. A text shorter than ``shingle_size`` words is a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprints(chunk, shingle_size) for chunk in chunk_texts(texts)
        ]
        return pa.array(np.concatenate(fingerprints))

    return arrow_udf(fingerprint_batch, "long")(text_col)


def near_copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint``, ``component_id`` and ``component_size``.

    Each connected component of the near-duplicate graph is identified by its smallest document id.
    """
    return _classified(docs, id_col, text_col, shingle_size, max_distance).select(
        col("key.id").alias(id_col),
        col("node").alias("fingerprint"),
        "component_id",
        "component_size",
    )


def find_near_duplicate_clusters(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each distinct ``document_key`` as ``key``, with its component as ``cluster``.

    Clusters are labelled by fingerprint, so null or duplicate ids cannot split or merge them.
    """
    node = fingerprint(text_col, shingle_size).alias("node")
    hashed_df = materialize(
        docs.select(document_key(id_col, text_col).alias("key"), node).distinct()
    )
    nodes = materialize(hashed_df.select("node").distinct())
    components = materialize(
        with_component(nodes, "node", find_spanning_edges(nodes, max_distance))
    )
    return join_dimension(hashed_df, components, "node", "inner").selectExpr(
        "key", "component AS cluster"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per component, the one with the smallest id.

    A Bloom filter lets documents without near duplicates bypass the shuffle.
    """
    clustered_df = _classified(docs, id_col, text_col, shingle_size, max_distance)
    duplicates_df = materialize(
        clustered_df.filter("component_size > 1").select("key", "leads").distinct()
    )
    keyed_df = docs.select(
        struct("*").alias("row"), document_key(id_col, text_col).alias("key")
    )
    unique_df, candidates_df = bloom.split(
        keyed_df, "key", bloom.build_filter(duplicates_df, "key")
    )
    deduplicated_df = (
        first_per_group(candidates_df, ["key"], [xxhash64(to_json("row"))])
        .join(duplicates_df, "key", "left")
        .filter("leads IS NOT false")
    )
    return unique_df.select("row.*").union(deduplicated_df.select("row.*"))


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_blocks: int | None = None,
    chunk_size: int = PIECE_SIZE,
) -> DataFrame:
    """Return (node, neighbour) edges that yield the same components as all matching pairs.

    The ``node`` column must hold distinct fingerprints. ``num_blocks`` affects only performance.
    By default it grows with the input to keep buckets small.
    """
    masks = _build_block_masks(
        num_blocks or _choose_block_count(fingerprints.count(), max_distance),
        max_distance,
    )
    bucket_keys = array(
        *(col("node").bitwiseAND(lit(mask).cast("long")) for mask in masks)
    )
    bucketed_df = fingerprints.select(
        "node", posexplode(bucket_keys).alias("choice", "blocks")
    )
    return (
        assign_tiles(bucketed_df, ["choice", "blocks"], "node", chunk_size)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "node")
        .mapInArrow(
            partial(_verify_candidates, max_distance=max_distance),
            "node long, neighbour long",
        )
    )


def _classified(
    docs: DataFrame, id_col: str, text_col: str, shingle_size: int, max_distance: int
) -> DataFrame:
    hashed_df = materialize(
        docs.select(
            document_key(id_col, text_col).alias("key"),
            fingerprint(text_col, shingle_size).alias("node"),
        )
    )
    min_key = min_by("key", struct(isnull("key.id"), "key"))
    nodes = materialize(
        hashed_df.groupBy("node")
        .agg(min_key.alias("first"), count("*").alias("copies"))
        .withColumn("first_id", col("first.id"))
    )
    components = with_component_stats(
        nodes, find_spanning_edges(nodes.select("node"), max_distance)
    )
    return join_dimension(hashed_df, components, "node", "inner").withColumn(
        "leads", col("leads") & (col("key") == col("first"))
    )


def _choose_block_count(num_fingerprints: int, max_distance: int) -> int:
    num_blocks = max_distance + 1
    while num_fingerprints > _TARGET_BUCKET_SIZE * 2 ** (
        64 * (num_blocks - max_distance) / num_blocks
    ):
        num_blocks += 1
    return num_blocks


def _build_block_masks(num_blocks: int, max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of all but ``max_distance`` blocks."""
    if not 0 <= max_distance < num_blocks <= 64:
        raise ValueError(
            "There must be more blocks than differing bits, and at most 64."
        )
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(texts: list[bytes], shingle_size: int) -> np.ndarray:
    hashes_per_text = [_hash_shingles(text, shingle_size) for text in texts]
    hashes = RaggedArray(
        np.concatenate(hashes_per_text), np.array([len(h) for h in hashes_per_text])
    )
    # Count bits eight at a time, using a histogram of byte values per text and byte position.
    bin_ids = hashes.owners() * 256 + hashes.values.view(np.uint8).reshape(-1, 8).T
    histograms = np.array(
        [np.bincount(byte_bins, minlength=256 * len(texts)) for byte_bins in bin_ids]
    )
    bit_counts = np.hstack(histograms.reshape(8, -1, 256) @ BITS_OF_BYTE.astype(float))
    is_set = 2 * bit_counts > hashes.counts[:, None]
    return np.packbits(is_set, bitorder="little").view(np.int64)


def _hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_size, len(words))))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), np.uint64
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spanning edges of each tile. Rows must be sorted by tile.

    The last tile of each batch is buffered because it may continue in the next batch.
    """
    buffered = np.empty((1 + len(_TILE_KEY), 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered, [batch[name].to_numpy() for name in ["node", *_TILE_KEY]]]
        )
        tile_ids = np.cumsum(np.r_[False, (rows[1:, 1:] != rows[1:, :-1]).any(axis=0)])
        is_complete = tile_ids < tile_ids[-1]
        buffered = rows[:, ~is_complete]
        yield _build_spanning_forest(
            rows[0, is_complete], tile_ids[is_complete], max_distance
        )
    yield _build_spanning_forest(buffered[0], np.zeros_like(buffered[0]), max_distance)


def _build_spanning_forest(
    nodes: np.ndarray, tile_ids: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return an edge from each non-root node to the root of its component within a tile.

    Each iteration compares rows ``offset`` apart, vectorised across all tiles.
    """
    bits = nodes.view(np.uint64)
    roots = np.arange(len(nodes))
    left = roots
    tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
    offset = 1
    while len(left := left[left + offset < tile_ends[left]]):
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        if (roots[matches] != roots[matches + offset]).any():
            roots = label_components(
                len(nodes), roots[matches], roots[matches + offset]
            )[roots]
        offset += 1
    is_child = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_child], "neighbour": nodes[roots[is_child]]}
    )
