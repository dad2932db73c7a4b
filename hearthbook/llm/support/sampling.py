"""Bounded-size, hash-based sampling that is independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit, pmod


def is_sampled(row_hash: Column, limit: int, total_rows: Column | int) -> Column:
    """Return a predicate that downsamples ``total_rows`` to ``limit`` plus a small safety margin."""
    return pmod(row_hash, greatest(lit(total_rows), lit(1))) < 1.25 * limit + 100


def bounded_sample(df: DataFrame, row_hash: Column, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by ``row_hash``, keeping all rows if they fit the limit."""
    return (
        df.filter(is_sampled(row_hash, limit, df.count()))
        .orderBy(row_hash)
        .limit(limit)
    )
