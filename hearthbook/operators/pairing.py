"""Greedy one-to-one matching between two sets of transaction legs, in FIFO order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    some,
    unix_date,
    when,
)

from hearthbook.functions import in_task
from hearthbook.operators.groups import top_per_group
from hearthbook.sizes import shuffle_partitions
from hearthbook.sources.folders import materialize

# Skew threshold: pools with more legs than this are split and matched in bundles.
LEGS_PER_POOL = 100_000

_BUNDLED_SCHEMA = (
    "pool string, seeks boolean, day int, account string, leg string,"
    " stretch string, bundle string, size int, place int, mask binary"
)
_ALLOCATION_SCHEMA = "seeker string, seeker_place int, offer string, offer_place int, size int, days_apart int"


def pair_in_order(
    legs: DataFrame, max_days: int, legs_per_pool: int = LEGS_PER_POOL
) -> DataFrame:
    """Match legs one-to-one within each pool and return ``seeker, offer, days_apart``.

    ``legs`` must have the non-null columns ``leg`` (unique string ID), ``pool`` (string match key),
    ``account``, ``txn_date`` and ``seeks`` (true for a seeker, false for an offer). It is read more
    than once, so pass a materialized DataFrame. Seekers are processed by date, then ``leg``. Each
    is paired with the first unmatched offer, in the same order, that belongs to another account
    and is dated 0 to ``max_days`` days later.

    Each match depends on the previous ones, so a pool is processed in one sequential pass without
    generating candidate pairs. Skewed pools are first split and bundled across the cluster.
    """
    rows = legs.select(
        "pool", "seeks", unix_date("txn_date").alias("day"), "account", "leg"
    )
    skewed_pools = materialize(
        rows.groupBy("pool").count().where(col("count") > legs_per_pool)
    )
    single_leg_bundles = rows.join(skewed_pools, "pool", "left_anti").selectExpr(
        "* EXCEPT (leg)",
        "leg AS stretch",
        "leg AS bundle",
        "1 AS size",
        "binary(NULL) AS mask",
    )
    pairs = _allocate(single_leg_bundles, max_days).select(
        "seeker", "offer", "days_apart"
    )
    if skewed_pools.isEmpty():
        return pairs
    bundled_legs = materialize(
        _assign_bundles(rows.join(skewed_pools, "pool", "left_semi"), max_days)
    )
    return pairs.union(_pair_bundles(bundled_legs, max_days))


def pair_in_range(legs: DataFrame, max_days: int) -> DataFrame:
    """Match legs like ``pair_in_order``, skipping offers outside the seeker's amount range.

    An offer's ``amount`` must be between the seeker's ``lowest`` and ``highest``. These legs are
    not interchangeable, so they cannot be bundled: each pool is streamed through one task.
    """
    day = unix_date("txn_date")
    sort_day = when(col("seeks"), day).otherwise(day - max_days)
    leg_columns = ["pool", "seeks", "leg", "account", "amount", "lowest", "highest"]
    return (
        legs.select(*leg_columns, day.alias("day"), sort_day.alias("turn"))
        .repartition("pool")
        .sortWithinPartitions("pool", "turn", "seeks", "leg")
        .mapInPandas(
            in_task.allocate_in_range, "seeker string, offer string, days_apart int"
        )
    )


def _assign_bundles(rows: DataFrame, max_days: int) -> DataFrame:
    """Assign each leg of a skewed pool to a bundle and a position within that bundle.

    A pool is split into independent segments before each day that falls outside every earlier
    seeker's match window. Its two largest accounts can only match each other's offers or those of
    a third account. So, between two legs from other accounts, each one's same-day legs form a
    single bundle.
    """
    day_window = Window.partitionBy("pool").orderBy("day")
    preceding_days = day_window.rowsBetween(Window.unboundedPreceding, -1)
    last_match_day = F.max(when(col("seeks"), col("day") + max_days)).over(
        preceding_days
    )
    segments = (
        rows.groupBy("pool", "day")
        .agg(some("seeks").alias("seeks"))
        .withColumn("is_cut", last_match_day < col("day"))
        .select("pool", "day", count_if("is_cut").over(day_window).alias("piece"))
    )
    leg_counts = rows.groupBy("pool", "account").count()
    top_accounts = top_per_group(
        leg_counts, ["pool"], [desc("count"), "account"], 2, "rank"
    )
    sort_keys = ["pool", "seeks", "day", "leg"]
    return (
        rows.join(materialize(segments), ["pool", "day"])
        .join(materialize(top_accounts), ["pool", "account"], "left")
        .withColumns(
            {"pool": concat_ws(" ", "pool", "piece"), "is_busy": isnotnull("rank")}
        )
        .select(*rows.columns, "is_busy")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInPandas(in_task.bundle_legs, _BUNDLED_SCHEMA)
    )


def _pair_bundles(bundled_legs: DataFrame, max_days: int) -> DataFrame:
    """Match at bundle level, then expand to leg pairs by joining on position within the bundle."""
    pairs = (
        _allocate(bundled_legs.where("place = 0").drop("leg", "place"), max_days)
        .repartition(shuffle_partitions(bundled_legs.sparkSession), "seeker")
        .withColumn("step", explode(sequence(lit(0), col("size") - 1)))
    )
    for side in ("seeker", "offer"):
        leg_positions = bundled_legs.select(col("bundle").alias(side), "place", "leg")
        pairs = (
            pairs.withColumn("place", col(f"{side}_place") + col("step"))
            .join(leg_positions, [side, "place"])
            .drop(side, "place")
            .withColumnRenamed("leg", side)
        )
    return pairs.select("seeker", "offer", "days_apart")


def _allocate(bundles: DataFrame, max_days: int) -> DataFrame:
    day = col("day")
    return (
        bundles.withColumn("turn", when(col("seeks"), day).otherwise(day - max_days))
        .repartition("pool")
        .sortWithinPartitions("pool", "turn", "seeks", "stretch", "bundle")
        .mapInPandas(in_task.allocate_offers, _ALLOCATION_SCHEMA)
    )
