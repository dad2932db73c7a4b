"""Skew-resistant group operations that stay distributed when one group holds most of the rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    first,
    floor,
    grouping,
    isnotnull,
    last,
    lit,
    max_by,
    pmod,
    row_number,
    when,
    xxhash64,
)

from hearthbook.functions.measures import alias_columns
from hearthbook.sizes import partitions_to_sort, shuffle_partitions

# Maximum salts per group when joining rows to their group summary. Must be a power of two.
NUM_SALTS = 4096

# Positions per block of a split window. A 32-bit position yields at most this many blocks too.
BLOCK_SIZE = 65_536

# Groups are counted by hash slot. This many slots keeps collisions with a skewed group rare.
_SLOTS_PER_PARTITION = 64


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by combines aggregates and fills in missing groups without a join.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the column ``rank``.

    Spark plans a filtered ``row_number`` as a group limit on both sides of the shuffle, so each
    task shuffles at most ``limit`` rows per group, regardless of group size.
    """
    row_num = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank, row_num).filter(col(rank) <= limit)


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, group, order, 1, "_rank").drop("_rank")


def prefilter_group_candidates(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return candidates that include each group's first row, partitioned to keep sorts small.

    If the session has enough shuffle partitions, the input is returned unchanged. Otherwise it is
    repartitioned, and Spark plans no group limit before that shuffle. To avoid skew, groups are
    counted in one pass, and any that would fill a partition is reduced to its first row beforehand.
    """
    num_partitions = partitions_to_sort(rows)
    if num_partitions <= shuffle_partitions(rows.sparkSession):
        return rows
    slot = pmod(xxhash64(*group), lit(num_partitions * _SLOTS_PER_PARTITION))
    if skewed_slots := _find_skewed_slots(rows, slot, num_partitions):
        first_rows = first_per_group(rows.filter(slot.isin(skewed_slots)), group, order)
        rows = rows.filter(~slot.isin(skewed_slots)).unionByName(first_rows)
    return rows.repartition(num_partitions, *group)


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    item_col: str,
    measures: Mapping[str, Column],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` items per group by the first measure, breaking ties by name.

    Adds ``rank`` and ``group_total``, that measure over all the group's items, ranked or not. The
    total is computed as an extra row that sorts first, which avoids a second pass and a join.
    """
    rank_measure = next(iter(measures))
    totals = rows.groupingSets([[*group, item_col], [*group]], *group, item_col).agg(
        *alias_columns(**measures), grouping(item_col).alias("_is_total")
    )
    order = [desc("_is_total"), desc(rank_measure), item_col]
    group_total = first(rank_measure).over(Window.partitionBy(*group).orderBy(*order))
    return (
        top_per_group(totals, group, order, limit + 1, "rank")
        .withColumns({"group_total": group_total, "rank": col("rank") - 1})
        .filter("rank > 0")
        .drop("_is_total")
    )


def with_group_summary(
    rows: DataFrame,
    group: Sequence[str],
    salt_key: str,
    aggregates: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only groups that satisfy ``having``.

    A window would pull a whole group into one task. Instead, the summary is pre-aggregated and
    joined back on the group and a salt hashed from ``salt_key``. It is replicated only for the
    salts that occur, at most ``NUM_SALTS``. ``rows`` is read twice, and its group columns must not
    be null.
    """
    salted = rows.withColumn("_salt", F.hash(salt_key).bitwiseAND(NUM_SALTS - 1))
    summaries = salted.groupBy(*group).agg(
        *alias_columns(**aggregates), collect_set("_salt").alias("_salt")
    )
    if having is not None:
        summaries = summaries.filter(having)
    replicated = summaries.withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [*group, "_salt"]).drop("_salt")


def with_previous(
    rows: DataFrame,
    group: Sequence[str],
    position_col: str,
    value: Column,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``previous``: the last non-null ``value`` at an earlier position in the row's group.

    Each group is split into blocks of positions. Rows look back within their block, falling back
    to a value carried forward from earlier blocks by a second window over one row per block.
    """

    def last_preceding_value(partition_cols: Sequence[str], order: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return last("_value", ignorenulls=True).over(preceding)

    block_keys = [*group, "_block"]
    block_rows = rows.withColumns(
        {"_block": floor(col(position_col) / block_size), "_value": value}
    )
    carry_forward = (
        block_rows.groupBy(*block_keys)
        .agg(
            max_by("_value", when(isnotnull("_value"), col(position_col))).alias(
                "_value"
            )
        )
        .withColumn("_value", last_preceding_value(group, "_block"))
        .filter("_value IS NOT NULL")
    )
    # A carry-forward row has a null position, so it sorts first in its block.
    return (
        union_by_name([block_rows, carry_forward])
        .withColumn("previous", last_preceding_value(block_keys, position_col))
        .filter(isnotnull(position_col))
        .drop("_block", "_value")
    )


def _find_skewed_slots(rows: DataFrame, slot: Column, num_partitions: int) -> list[int]:
    """Return the slots larger than an average partition (always fewer than ``num_partitions``)."""
    counts = rows.select(slot.alias("slot")).rollup("slot").count()
    top_counts = dict(counts.orderBy(desc("count")).take(1 + num_partitions))
    rows_per_partition = top_counts.pop(None, 0) / num_partitions
    return [
        slot_id for slot_id, count in top_counts.items() if count > rows_per_partition
    ]
