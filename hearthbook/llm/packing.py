"""Pack documents into fixed-length sequences using best-fit bin packing with conflict constraints.

A document is split only if it is longer than a sequence (Ding et al., 2024). Pieces are placed
longest first. Open bins are sorted by remaining capacity, and each tracks its sources and duplicate
clusters in bitmasks. The search starts at the fullest bin that fits the piece and continues until
it finds a compatible bin. Pieces are hash-partitioned into pools of bounded size, which are packed
independently, so a skewed source or cluster is spread across all pools.

Lengths are measured in words. Null text has zero words, and documents without words get no bin.
Duplicate rows are all placed, each in a different bin. A null source counts as a separate source, a
null cluster is a singleton, and ids may be null or duplicated. Ties go to the oldest bin, and
results are deterministic. Empty input gives empty output. Other columns are ignored, regardless of
their names.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hearthbook.llm.support.text import content_digest, document_key, word_count
from hearthbook.operators.groups import first_per_group
from hearthbook.sources.folders import materialize

# bin_id = pool * _BINS_PER_POOL + bin number within the pool.
_BINS_PER_POOL = 2**24

_MAX_EXPLODE_SIZE = 4096


@dataclass(frozen=True)
class PackingLimits:
    """Bin packing constraints.

    A bin holds up to ``capacity`` words from at most ``max_sources`` sources. Source pairs listed
    in ``kept_apart`` never share a bin. ``pool_size`` is the average number of pieces per pool.
    """

    capacity: int = 2048
    max_sources: int = 4
    kept_apart: tuple[tuple[str, str], ...] = ()
    pool_size: int = 4096


class _Bin(NamedTuple):
    room: int
    number: int
    sources: int = 0
    clusters: int = 0


def compute_placements(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    cluster: str | DataFrame | None = None,
    limits: PackingLimits = PackingLimits(),
) -> DataFrame:
    """Return one row per document piece with its bin assignment.

    The output columns are the document id, ``source``, ``copy``, ``piece``, ``n_words``,
    ``bin_id``, ``offset`` and the hashed ``cluster``. A document without words gets a single row
    with a null ``bin_id``.

    Documents in the same cluster never share a bin. By default, identical texts form a cluster.
    ``cluster`` can also be a column of ``docs``, or a DataFrame with one ``cluster`` per ``key``
    (see ``document_key``), which is joined without shuffling the text.
    """
    placements = _assign_bins(docs, doc_id, text, source, cluster, limits)
    columns = ["source", "copy", "piece", "n_words", "bin_id", "offset", "cluster"]
    return placements.select(col("key.id").alias(doc_id), *columns)


def pack(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    cluster: str | DataFrame | None = None,
    limits: PackingLimits = PackingLimits(),
) -> DataFrame:
    """Pack documents into sequences and return one row per sequence.

    The output columns are ``bin_id``, ``n_words``, ``doc_ids``, ``pieces`` and ``texts``.
    Concatenating a document's pieces in piece order reproduces its text exactly.
    """
    placements = _assign_bins(docs, doc_id, text, source, cluster, limits).filter(
        "bin_id IS NOT NULL"
    )
    keyed_docs = docs.select(
        document_key(doc_id, text).alias("key"), col(text).alias("text")
    )
    piece_pattern = lit(rf"\G(?:\s*+\S++){{1,{limits.capacity}}}+\s*+")
    exploded_pieces = posexplode(regexp_extract_all("text", piece_pattern, 0)).alias(
        "piece", "text"
    )
    pieces = first_per_group(
        keyed_docs.select("key", exploded_pieces), ["key", "piece"], ["piece"]
    )
    content = sort_array(collect_list(struct("offset", "key.id", "piece", "text")))
    return (
        placements.join(pieces, ["key", "piece"])
        .groupBy("bin_id")
        .agg(F.sum("n_words").alias("n_words"), content.alias("content"))
        .select("bin_id", "n_words", "content.id", "content.piece", "content.text")
        .toDF("bin_id", "n_words", "doc_ids", "pieces", "texts")
    )


def _assign_bins(
    docs: DataFrame,
    doc_id: str,
    text: str,
    source: str,
    cluster: str | DataFrame | None,
    limits: PackingLimits,
) -> DataFrame:
    metadata_cols = [
        document_key(doc_id, text).alias("key"),
        col(source).cast("string").alias("source"),
        word_count(text).alias("size"),
    ]
    if isinstance(cluster, DataFrame):
        clustered_docs = docs.select(*metadata_cols).join(cluster, "key", "left")
    else:
        cluster_col = content_digest(text) if cluster is None else col(cluster)
        clustered_docs = docs.select(*metadata_cols, cluster_col.alias("cluster"))
    cluster_hash = when(isnull("cluster"), xxhash64("key")).otherwise(
        xxhash64("cluster")
    )
    metadata = clustered_docs.select(
        "key", "source", cluster_hash.alias("cluster"), "size"
    )
    distinct_docs = materialize(
        metadata.groupBy(*metadata.columns).agg(F.count("*").alias("copies"))
    )
    piece_count = F.ceil(col("size") / limits.capacity)
    total_pieces = distinct_docs.agg(F.sum(piece_count * col("copies"))).first()[0] or 0
    num_pools = max(1, ceil(total_pieces / limits.pool_size))

    def pack_group(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, limits)

    copies = _replicate_rows(distinct_docs, col("copies"), "copy")
    remaining_words = col("size") - col("piece") * limits.capacity
    pieces = _replicate_rows(
        copies.filter("size > 0"), piece_count, "piece"
    ).withColumns(
        {
            "n_words": least(remaining_words, lit(limits.capacity)),
            "pool": pmod(
                xxhash64("key", "source", "cluster", "copy", "piece"), lit(num_pools)
            ),
        }
    )
    schema = f"{pieces.schema.toNullable().toDDL()}, bin_id long, offset long"
    empty_docs = copies.filter("size = 0").withColumns(
        {"piece": lit(0), "n_words": lit(0)}
    )
    placements = pieces.groupBy("pool").applyInArrow(pack_group, schema)
    return placements.unionByName(empty_docs, allowMissingColumns=True)


def _replicate_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times with a 0-based index, exploding twice to limit array size."""
    batch_starts = sequence(lit(0), count - 1, lit(_MAX_EXPLODE_SIZE))
    batch_indices = sequence(
        index_col, least(col(index_col) + _MAX_EXPLODE_SIZE, count) - 1
    )
    return df.withColumn(index_col, explode(batch_starts)).withColumn(
        index_col, explode(batch_indices)
    )


def _pack_pool(pool: pa.Table, limits: PackingLimits) -> pa.Table:
    """Pack one pool, adding each piece's ``bin_id`` and ``offset``."""
    tiebreakers = ["cluster", "key.id", "key.content", "source", "copy", "piece"]
    sort_keys = [
        ("n_words", "descending"),
        *((name, "ascending") for name in tiebreakers),
    ]
    pool = pool.take(pc.sort_indices(pool.flatten(), sort_keys))
    sources = pool["source"].to_pylist()
    clusters = pool["cluster"].to_pylist()
    source_bits = _bits(sources)
    cluster_bits = _bits(clusters)
    conflict_masks = dict.fromkeys(sources, 0)
    for left, right in limits.kept_apart:
        if left in conflict_masks and right in conflict_masks:
            conflict_masks[left] |= source_bits[right]
            conflict_masks[right] |= source_bits[left]
    pieces = zip(
        pool["n_words"].to_pylist(),
        map(source_bits.get, sources),
        map(conflict_masks.get, sources),
        map(cluster_bits.get, clusters),
    )
    bin_numbers, offsets = np.array(list(best_fit(pieces, limits))).T
    bin_ids = pool["pool"].to_numpy() * _BINS_PER_POOL + bin_numbers
    return pool.append_column("bin_id", [bin_ids]).append_column("offset", [offsets])


def best_fit(
    pieces: Iterable[tuple[int, int, int, int]], limits: PackingLimits
) -> Iterator[tuple[int, int]]:
    """Yield the best-fit bin number and offset for each piece.

    Each piece is a tuple of (size, source bit, bitmask of conflicting sources, cluster bit).
    """
    bins: list[_Bin] = []
    for size, source_bit, conflict_mask, cluster_bit in pieces:
        for index in range(bisect_left(bins, (size,)), len(bins)):
            _, _, source_mask, cluster_mask = bins[index]
            has_conflict = cluster_mask & cluster_bit or source_mask & conflict_mask
            if (
                not has_conflict
                and (source_mask | source_bit).bit_count() <= limits.max_sources
            ):
                remaining, bin_number, source_mask, cluster_mask = bins.pop(index)
                break
        else:
            remaining, bin_number, source_mask, cluster_mask = _Bin(
                limits.capacity, len(bins)
            )
        insort(
            bins,
            _Bin(
                remaining - size,
                bin_number,
                source_mask | source_bit,
                cluster_mask | cluster_bit,
            ),
        )
        yield bin_number, limits.capacity - remaining


def _bits(values: list) -> dict:
    return {value: 1 << index for index, value in enumerate(dict.fromkeys(values))}
