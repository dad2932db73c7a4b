"""Near-duplicate vector detection with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with a separate codebook, and the pair of codes identifies the
vector's cell in a product grid. Every vector probes its nearest cells in multi-sequence order and
is compared with the vectors assigned to them by exact cosine similarity. The probe count is
increased until the index reaches the target recall, measured against brute force on a sample of
queries. This gives no false positives and few false negatives. Identical vectors are deduplicated
first, and large cells are split into tiles.

Only vectors with the same length and the same non-null label are compared. Vectors that are null,
empty or zero, or contain a null or non-finite element, never match. Every input row gets a result,
and duplicate rows match each other. A null id is never used as the id of a component that has a
non-null id. Empty input produces empty output. Other columns are ignored, regardless of their names.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    equal_null,
    exists,
    forall,
    format_string,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from hearthbook.functions.in_task import label_components
from hearthbook.llm.support.multi_index import MultiIndex
from hearthbook.llm.support.sampling import bounded_sample
from hearthbook.llm.support.sharing import BroadcastValue
from hearthbook.llm.support.tiles import assign_tiles, with_component_stats
from hearthbook.operators.joins import join_dimension
from hearthbook.sizes import partitions_for
from hearthbook.sources.folders import materialize

# Rows per block. Bounds task memory when computing distances to all centroids or all queries.
_BLOCK_ROWS = 2048


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and index training parameters.

    The codebooks are fitted on at most ``sample_size`` vectors. Of those, ``recall_queries`` are
    also compared with all rows by brute force to measure recall.
    """

    min_cosine: float = 0.93
    target_recall: float = 0.98
    sample_size: int = 20_000
    recall_queries: int = 1000
    vectors_per_cell: int = 64
    piece_size: int = 1024
    seed: int = 0


def find_near_duplicate_groups(
    df: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id``, ``kept`` and ``measured_recall``.

    ``n_links`` counts the other rows that match directly. ``component_id`` is the smallest id in
    the row's connected component, and the row with that id is marked ``kept``. The index's
    ``measured_recall`` is null if no sampled query matches a different vector.
    """
    vector = col(embedding)
    is_valid = (
        isnotnull(label)
        & forall(vector, lambda x: (F.abs(x) < float("inf")).eqNullSafe(True))
        & exists(vector, lambda x: x != 0)
    )
    stratum = struct(col(label).alias("label"), size(vector).alias("length"))
    # Combine two hashes into a 128-bit node key so that collisions are negligible at any scale.
    hashes = (xxhash64(lit(salt), stratum, vector) for salt in range(2))
    keyed_df = df.select(
        col(vec_id).alias("id"),
        when(is_valid, format_string("%016x%016x", *hashes)).alias("node"),
        to_json(stratum).alias("stratum"),
        vector.alias("vector"),
    )
    valid_df = keyed_df.filter("node IS NOT NULL")
    nodes_df = materialize(
        valid_df.groupBy("node", "stratum", "vector").agg(
            F.min("id").alias("first_id"), count("*").alias("copies")
        )
    )
    index, recall = fit_index(nodes_df, search)
    edges_df = materialize(_find_similarity_edges(nodes_df, index, search))
    link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = with_component_stats(
        nodes_df.select("node", "first_id", "copies").join(
            link_counts_df, "node", "left"
        ),
        edges_df.filter("node != neighbour").select("node", "neighbour"),
    )
    linked_df = join_dimension(
        valid_df.select("id", "node"), components_df, "node", "inner"
    ).selectExpr("id", "coalesce(links, 0) + copies - 1 AS n_links", "component_id")
    invalid_df = keyed_df.filter("node IS NULL").selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    return linked_df.unionByName(invalid_df).select(
        col("id").alias(vec_id),
        "n_links",
        "component_id",
        equal_null("id", "component_id").alias("kept"),
        lit(recall).cast("double").alias("measured_recall"),
    )


def fit_index(
    nodes_df: DataFrame, search: SearchConfig
) -> tuple[MultiIndex, float | None]:
    """Fit an index on distinct (node, stratum, vector) rows and tune it to the target recall.

    Returns the index and its measured recall.
    """
    sample_hash = xxhash64("node", lit(search.seed))
    vectors_df = nodes_df.select("node", "stratum", "vector")
    sample = bounded_sample(vectors_df, sample_hash, search.sample_size).toArrow()
    max_stratum_size = (
        nodes_df.groupBy("stratum").count().agg(F.max("count")).first()[0] or 1
    )
    num_centroids = ceil(sqrt(max_stratum_size / search.vectors_per_cell))
    vectors = _to_unit_vectors(sample["vector"])
    rng = np.random.default_rng(search.seed)
    index = MultiIndex.fit(vectors, num_centroids, rng)
    index = index.reaching(search.target_recall, search.min_cosine, vectors, rng)

    queries = sample[: search.recall_queries]
    recall = _measure_recall(vectors_df, queries, index, search.min_cosine)
    while recall is not None and recall < search.target_recall:
        index = replace(index, probes=min(2 * index.probes, index.cells))
        recall = _measure_recall(vectors_df, queries, index, search.min_cosine)
    return index, recall


def _measure_recall(
    nodes_df: DataFrame, queries: pa.Table, index: MultiIndex, min_cosine: float
) -> float | None:
    """Return the index's recall on the queries, relative to a brute-force search of all nodes."""
    shared = BroadcastValue(nodes_df.sparkSession, (queries.to_pydict(), index))
    count_hits = partial(_count_recall_hits, shared=shared, min_cosine=min_cosine)
    counts_df = nodes_df.mapInArrow(count_hits, "links long, found long")
    return counts_df.agg(try_divide(F.sum("found"), F.sum("links"))).first()[0]


def _count_recall_hits(
    batches: Iterator[pa.RecordBatch], shared: BroadcastValue, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    queries, index = shared.value
    for block in _iter_blocks(batches):
        combined = pa.concat_tables([pa.table(queries, block.schema), pa.table(block)])
        vectors = _to_unit_vectors(combined["vector"])
        num_queries = len(queries["node"])
        nodes, strata = (
            _dictionary_encode(combined[name]) for name in ("node", "stratum")
        )
        query_idx, row_idx = np.nonzero(
            vectors[:num_queries] @ vectors[num_queries:].T >= min_cosine
        )
        row_idx += num_queries
        is_match = (strata[query_idx] == strata[row_idx]) & (
            nodes[query_idx] != nodes[row_idx]
        )
        is_hit = index.meet(vectors, query_idx[is_match], row_idx[is_match])
        yield pa.record_batch({"links": [len(is_hit)], "found": [is_hit.sum()]})


def _find_similarity_edges(
    nodes_df: DataFrame, index: MultiIndex, search: SearchConfig
) -> DataFrame:
    """Return one row per tile and matched node.

    ``links`` counts the matching rows, and ``neighbour`` is the representative of the node's
    connected component within the tile.
    """
    shared = BroadcastValue(nodes_df.sparkSession, index)

    def get_probe_cells(vectors: pa.Array) -> pa.Array:
        cell_lists = []
        for block in _iter_blocks([vectors]):
            cells = shared.value.itineraries(_to_unit_vectors(block))
            offsets = np.r_[0, np.cumsum((cells >= 0).sum(axis=1))].astype(np.int32)
            cell_lists.append(pa.ListArray.from_arrays(offsets, cells[cells >= 0]))
        return pa.concat_arrays(cell_lists)

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, search.min_cosine)

    probes = posexplode(arrow_udf(get_probe_cells, "array<long>")("vector")).alias(
        "stop", "cell"
    )
    probes_df = nodes_df.select("node", "stratum", "vector", "copies", probes)
    tile_keys = ["stratum", "cell", "low", "high"]
    return (
        assign_tiles(probes_df, ["stratum", "cell"], "node", search.piece_size)
        .repartition(partitions_for(nodes_df), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(compare, "node string, neighbour string, links long")
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare all vectors in the tile with those assigned to its cell, once per pair."""
    vectors = _to_unit_vectors(tile["vector"])
    probe_rank, piece, copies = (
        tile[name].to_numpy() for name in ("stop", "piece", "copies")
    )
    assigned_idx = np.flatnonzero(probe_rank == 0)
    is_match = vectors @ vectors[assigned_idx].T >= min_cosine
    is_match[assigned_idx] &= assigned_idx[:, None] < assigned_idx
    if tile["low"][0] != tile["high"][0]:
        is_match &= piece[:, None] != piece[assigned_idx]
    left, right = np.nonzero(is_match)
    right = assigned_idx[right]
    link_counts = np.bincount(
        np.r_[left, right], copies[np.r_[right, left]], len(tile)
    ).astype(np.int64)
    neighbours = tile["node"].take(label_components(len(tile), left, right))
    edges = pa.table(
        {"node": tile["node"], "neighbour": neighbours, "links": link_counts}
    )
    return edges.filter(link_counts > 0)


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a float64 matrix of L2-normalised vectors, zero-padding the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=2)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    # Scale first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _dictionary_encode(values: pa.ChunkedArray) -> np.ndarray:
    return values.combine_chunks().dictionary_encode().indices.to_numpy()


def _iter_blocks(
    batches: Iterable[pa.RecordBatch | pa.Array],
) -> Iterator[pa.RecordBatch | pa.Array]:
    for batch in batches:
        yield from (
            batch[i : i + _BLOCK_ROWS] for i in range(0, len(batch), _BLOCK_ROWS)
        )
