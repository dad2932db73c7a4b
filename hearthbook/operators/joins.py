"""Joins that handle key skew on the left side."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
)

from hearthbook.functions.choices import map_lookup
from hearthbook.sizes import shuffle_partitions, will_be_broadcast

# Keys are counted by hash slot, so the result stays small regardless of key cardinality.
_NUM_SLOTS = 2**16

# Salt at most this many of the largest slots. Any other holds under 1% of the rows and is left
# to Spark.
_MAX_SALTED_SLOTS = 128


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to a dimension table that has one row per ``key``.

    Spark broadcasts a small dimension. For a large one, skewed keys are salted and their dimension
    rows are replicated for each salt. Key frequencies are counted in a pass over ``df``, or over
    ``counted``, an optional DataFrame with the same keys that is cheaper to scan.
    """
    if will_be_broadcast(dimension):
        return df.join(dimension, key, how)
    num_salts = _salt_count_per_key(df if counted is None else counted, key)
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), num_salts))
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right`` on ``join_keys``. Nulls compare equal.

    The right side is deduplicated first, so only the left side can be skewed, which is the side
    that Spark's adaptive query execution can split.
    """
    conditions = [equal_null(f"row.{name}", f"other.{name}") for name in join_keys]
    right_keys = right.select(*join_keys).distinct()
    return left.alias("row").join(right_keys.alias("other"), conditions, "left_anti")


def _salt_count_per_key(df: DataFrame, key: str) -> Column:
    slot = pmod(F.hash(key), lit(_NUM_SLOTS))
    # The rollup's grand total is the largest count, so it is collected with the largest slots.
    counts = df.select(slot.alias("slot")).rollup("slot").count()
    top_counts = dict(counts.orderBy(desc("count")).take(1 + _MAX_SALTED_SLOTS))
    # Each salt gets fewer rows than a partition, so two salts sharing a partition add little skew.
    rows_per_salt = top_counts.pop(None, 0) / min(
        4 * shuffle_partitions(df.sparkSession), _NUM_SLOTS // 2
    )
    salt_counts = {
        slot_id: ceil(count / rows_per_salt)
        for slot_id, count in top_counts.items()
        if count > rows_per_salt
    }
    return coalesce(map_lookup(slot, salt_counts), lit(1)) if salt_counts else lit(1)
