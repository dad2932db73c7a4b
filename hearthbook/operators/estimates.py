"""Approximate aggregates using compact sketches that merge in any order and avoid shuffling rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hearthbook.functions.measures import row_count, total
from hearthbook.vocabulary import DEDUP_KEY, MONTH

# Bounds the relative rank error of a quantile at 1/2000.
_QUANTILE_ACCURACY = 2000

# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
_LOG_BUCKETS = 14


def estimate_spend_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile expense amount per month and category."""
    quantiles = percentile_approx("amount_abs", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        ledger.filter("is_spend_target AND amount_abs IS NOT NULL")
        .groupBy(MONTH, "category_lv1")
        .agg(row_count().alias("txn_count"), quantiles.alias("found"))
        .selectExpr(
            "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
        )
    )


def duplicate_factor(keyed: DataFrame) -> DataFrame:
    """Estimate rows per distinct key by month, plus an ``all`` row from the merged monthly sketches."""
    # Hash first because the HLL sketch would ignore an empty merchant name.
    merchant_hash = when(isnotnull("merchant_raw"), xxhash64("merchant_raw"))
    monthly_sketches = keyed.groupBy(MONTH).agg(
        row_count().alias("row_count"),
        hll_sketch_agg(DEDUP_KEY, _LOG_BUCKETS).alias("keys"),
        hll_sketch_agg(merchant_hash, _LOG_BUCKETS).alias("merchants"),
    )
    merged_sketches = monthly_sketches.agg(
        lit("all"),
        total("row_count"),
        hll_union_agg("keys"),
        hll_union_agg("merchants"),
    )
    return (
        monthly_sketches.union(merged_sketches)
        .select(
            MONTH,
            "row_count",
            zeroifnull(hll_sketch_estimate("keys")).alias("key_estimate"),
            zeroifnull(hll_sketch_estimate("merchants")).alias("merchant_estimate"),
        )
        .withColumn("duplicate_factor", try_divide("row_count", "key_estimate"))
    )
