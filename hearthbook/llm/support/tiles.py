"""Skew-resistant helpers for pairwise comparison within buckets of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
)

from hearthbook.operators.components import with_component
from hearthbook.operators.groups import with_group_summary
from hearthbook.sources.folders import materialize


def assign_tiles(
    df: DataFrame, bucket_cols: Sequence[str], id_col: str, chunk_size: int
) -> DataFrame:
    """Assign the rows of each bucket to tiles of at most about ``2 * chunk_size`` rows.

    Oversized buckets are hashed into chunks, and each pair of chunks forms a tile (``low``,
    ``high``). Each row gets its chunk index as ``piece`` and is replicated to that chunk's tiles.
    To compare each pair exactly once, do so where ``piece`` differs or ``low`` equals ``high``.
    """
    num_chunks = ceil(count("*") / chunk_size).cast("int").alias("pieces")
    # Materialize so that Spark has accurate size statistics and can choose a broadcast join.
    oversized_buckets = materialize(
        df.groupBy(*bucket_cols).agg(num_chunks).filter("pieces > 1")
    )
    return (
        df.join(oversized_buckets, list(bucket_cols), "left")
        .fillna({"pieces": 1})
        .withColumn("piece", pmod(F.hash(id_col), "pieces"))
        .withColumn("other", explode(sequence(lit(0), col("pieces") - 1)))
        .withColumns(
            {"low": least("piece", "other"), "high": greatest("piece", "other")}
        )
        .drop("pieces", "other")
    )


def with_component_stats(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component_id`` and ``component_size`` of each node's connected component.

    A ``node`` represents ``copies`` identical rows whose minimum id is ``first_id``. ``leads`` flags
    the one node per component that has the minimum id. The result is materialized.
    """
    labelled = materialize(with_component(nodes, "node", edges))
    aggregations = {
        "component_id": F.min("first_id"),
        "component_size": F.sum("copies"),
        "leader": min_by("node", struct(isnull("first_id"), "first_id", "node")),
    }
    return materialize(
        with_group_summary(labelled, ["component"], "node", aggregations)
        .withColumn("leads", col("node") == col("leader"))
        .drop("component", "leader")
    )
