"""Assign blocks from several sources to equal-sized shards, emulating a global random permutation.

The permutation is never materialised. Each node of a binary tree over the shards stores only its
block count per source, and its left child's share is sampled from the multivariate hypergeometric
distribution (Sanders et al., 2018). The counts sum exactly, and sampling is deterministic for a
given seed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

# Number of tree levels a task expands before the nodes are repartitioned.
_LEVELS_PER_STAGE = 6

# A prime larger than any quota, so multiplying by it modulo the quota is a permutation.
_PRIME = 10**18 - 11


def assign_blocks_to_shards(
    quotas: DataFrame, blocks: int, shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each (rank, block).

    ``quotas`` has one (rank, quota) row per source, and ``blocks`` is the total block count.
    """
    position = explode(sequence("first", col("first") + col("count") - 1)).alias("turn")
    permuted = col("turn").cast("decimal(18)") * _PRIME + xxhash64("rank", lit(seed))
    return (
        compute_shard_quotas(quotas, blocks, shards, seed)
        .select("shard", "rank", "quota", position)
        .select("shard", "rank", pmod(permuted, "quota").cast("long").alias("block"))
        # All rows derive from the root, so Spark estimates one row and would otherwise broadcast.
        .hint("merge")
    )


def compute_shard_quotas(
    quotas: DataFrame, blocks: int, shards: int, seed: int
) -> DataFrame:
    """Return the block ``count`` and start offset ``first`` for each shard and source."""

    def block_offset(shard: Column) -> Column:
        return shard * (blocks // shards) + least(shard, lit(blocks % shards))

    def make_child(
        low: Column, high: Column, split_fn: Callable[[Column, Column], Column]
    ) -> Column:
        allocations = F.filter(
            zip_with("held", "drawn", split_fn), lambda alloc: alloc["count"] > 0
        )
        return struct(low.alias("low"), high.alias("high"), allocations.alias("held"))

    def get_remainder(alloc: Column, left_count: Column) -> Column:
        return alloc.withField("first", alloc["first"] + left_count).withField(
            "count", alloc["count"] - left_count
        )

    low, high = col("low"), col("high")
    middle = shiftright(low + high, 1)
    left_counts = _multivariate_hypergeometric(
        counts=col("held.count"),
        population=block_offset(high) - block_offset(low),
        draws=block_offset(middle) - block_offset(low),
        lot=xxhash64(low, high, lit(seed)),
    )
    left_child = make_child(
        low, middle, lambda alloc, left_count: alloc.withField("count", left_count)
    )
    children = inline(array(left_child, make_child(middle, high, get_remainder)))

    root_allocation = expr("struct(rank, quota, 0L AS first, quota AS count)")
    nodes = quotas.filter("quota > 0").agg(
        lit(0).cast("long").alias("low"),
        lit(shards).cast("long").alias("high"),
        sort_array(collect_list(root_allocation)).alias("held"),
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("drawn", left_counts).select(children).filter(low < high)
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(2 ** min(level, 12), low)
    return nodes.select(low.alias("shard"), inline("held"))


def _multivariate_hypergeometric(
    counts: Column, population: Column, draws: Column, lot: Column
) -> Column:
    """Sample a count per category, drawing each in turn against all remaining categories."""

    def make_state(population: Column, draws: Column, samples: Column) -> Column:
        return struct(
            population.alias("population"), draws.alias("draws"), samples.alias("drawn")
        )

    def sample_category(acc: Column, count: Column) -> Column:
        def update_state(sample: Column) -> Column:
            samples = array_append(acc.drawn, sample)
            return make_state(acc.population - count, acc.draws - sample, samples)

        category_seed = xxhash64(lot, size(acc.drawn))
        return _hypergeometric(
            acc.population, count, acc.draws, category_seed, update_state
        )

    initial_state = make_state(population, draws, array().cast("array<long>"))
    return aggregate(counts, initial_state, sample_category)["drawn"]


def _hypergeometric(
    population: Column,
    successes: Column,
    draws: Column,
    lot: Column,
    finish: Callable[[Column], Column],
) -> Column:
    """Sample the number of successes in ``draws``, seeded by ``lot``, and apply ``finish`` to it.

    Uses reservoir sampling over the outcomes. ``odds`` is the cumulative probability mass divided
    by that of the current outcome. It is updated from the ratio of consecutive probabilities, which
    avoids factorials. Tail outcomes that are negligible at double precision are skipped.
    """
    mean = draws * (successes / population)
    max_deviation = 10 * sqrt(mean) + 20
    lower = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    upper = least(draws, successes, ceil(mean + max_deviation))

    def make_state(odds: Column, chosen: Column) -> Column:
        return struct(odds.alias("odds"), chosen.alias("chosen"))

    def update_reservoir(acc: Column, outcome: Column) -> Column:
        remaining_failures = population - successes - draws + outcome
        ratio = (
            outcome
            / (successes - outcome + 1)
            * (remaining_failures / (draws - outcome + 1))
        )
        odds = acc.odds * ratio + 1
        uniform = shiftrightunsigned(xxhash64(lot, outcome), 11) / 2.0**53
        return make_state(odds, when(uniform * odds < 1, outcome).otherwise(acc.chosen))

    initial_state = make_state(lit(0.0), lower)
    return aggregate(
        sequence(lower, upper),
        initial_state,
        update_reservoir,
        lambda acc: finish(acc.chosen),
    )
