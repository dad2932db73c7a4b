"""Connected components for graphs of any diameter and component size."""

from functools import partial
from itertools import count
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, when

from hearthbook.functions import in_task
from hearthbook.operators.groups import with_group_summary
from hearthbook.sources.folders import materialize

# Maximum number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 500_000


def build_shared_key_edges(
    df: DataFrame, node_col: str, key_col: str, hub: Column | None = None
) -> DataFrame:
    """Build edges connecting all nodes that share a value of ``key_col``.

    Each group forms a star around one ``hub`` (the smallest node by default) rather than a clique,
    so there are never more edges than rows.
    """
    aggregations = {
        "neighbour": F.min(node_col) if hub is None else hub,
        "is_shared": F.min(node_col) != F.max(node_col),
    }
    return (
        with_group_summary(
            df, [key_col], node_col, aggregations, having=col("is_shared")
        )
        .select(col(node_col).alias("node"), "neighbour")
        .where("node != neighbour")
        .distinct()
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Assign a ``component`` label to each value that occurs as ``node`` or ``neighbour``.

    Each label is an arbitrary member of its component. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): each task merges the nodes connected by its local edges, and the next level
    handles the remaining cross-task edges. Each level removes a constant fraction of the nodes, so
    the number of levels is logarithmic in the graph size. Each is materialized to the shared folder.
    """
    # Tasks may assign a node different roots. Prefer one from a task that held its outgoing edges.
    preferred_root = min_by("root", struct("away", "root"))
    parent_mappings, num_partitions = [], None
    for level in count():
        node_roots = materialize(
            _contract_edges(edges, level, edges_per_chunk, num_partitions)
        )
        conflict_count = when(F.min("root") != F.max("root"), F.count("root")).alias(
            "torn"
        )
        (total_conflicts,) = (
            node_roots.groupBy("node").agg(conflict_count).agg(F.sum("torn")).first()
        )
        if not total_conflicts:
            break
        # Fuller chunks merge more nodes per task, which reduces the number of levels.
        num_partitions = ceil(2 * total_conflicts / edges_per_chunk)
        parent_mappings.append(
            node_roots.groupBy("node").agg(preferred_root.alias("parent"))
        )
        edges = build_shared_key_edges(node_roots, "root", "node", hub=preferred_root)

    labels = node_roots.select("node", col("root").alias("component")).distinct()
    for parent_mapping in reversed(parent_mappings):
        # Materialize so that both sides of the join are plain shuffles, which lets Spark split
        # skewed partitions when one parent has most of the children.
        parent_labels = materialize(labels.withColumnRenamed("node", "parent"))
        labels = parent_mapping.join(parent_labels, "parent", "left").select(
            "node", coalesce("component", "parent").alias("component")
        )
    return labels


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add each row's ``component``. An isolated node forms its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(labels, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def _contract_edges(
    edges: DataFrame, level: int, edges_per_chunk: int, num_partitions: int | None
) -> DataFrame:
    """Run one contraction level. Rebalancing co-locates a node's edges but splits skewed partitions."""
    contract = partial(in_task.contract_edges, seed=level, max_edges=edges_per_chunk)
    node_type = edges.schema["node"].dataType.simpleString()
    bidirectional_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    rebalanced = bidirectional_edges.hint("rebalance", "node")
    return (
        (rebalanced.coalesce(num_partitions) if num_partitions else rebalanced)
        .sortWithinPartitions("node")
        .mapInPandas(contract, f"node {node_type}, root {node_type}, away boolean")
    )
