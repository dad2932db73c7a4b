"""Build-level diffs and validation over stored tables, looked up by their stable names."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, when

from hearthbook.functions.measures import row_count, share, total
from hearthbook.functions.transactions import is_inflow_expense, is_non_spend_as_spend
from hearthbook.operators import gold, gold_checks
from hearthbook.operators.groups import union_by_name
from hearthbook.policy import Policy
from hearthbook.vocabulary import DEDUP_KEY, MONTH, OTHER_CATEGORY

# Measures that differ by less than this are considered equal.
TOLERANCE = 0.01


def diff_gold_tables(
    published: Mapping[str, DataFrame], candidate: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the candidate's added, removed, changed and unchanged rows per Gold table and month."""
    aligned = union_by_name(
        _align_by_key(name, published[name], candidate[name]) for name in gold.TABLES
    )
    matched_count = least("published_rows", "candidate_rows")
    return aligned.groupBy("table_name", MONTH).agg(
        total(col("candidate_rows") - matched_count).alias("added_rows"),
        total(col("published_rows") - matched_count).alias("removed_rows"),
        total(matched_count, where=col("moved")).alias("changed_rows"),
        total(matched_count, where=~col("moved")).alias("unchanged_rows"),
        total("published_total").alias("published_total"),
        total("candidate_total").alias("candidate_total"),
    )


def count_violations(
    ledger: DataFrame, tables: Mapping[str, DataFrame], policy: Policy
) -> DataFrame:
    """Count violations of each of eight data quality checks, including Gold-to-ledger reconciliation."""
    cashflow = tables["monthly_cashflow"]
    other_spend = total("spend_amount", where=col("category_lv1") == OTHER_CATEGORY)
    other_shares = (
        tables["monthly_spend_by_category"]
        .groupBy(MONTH)
        .agg(share(other_spend, total("spend_amount")).alias("share"))
    )
    reviews = (
        tables["review_queue_count"]
        .groupBy(MONTH)
        .agg(total("review_count").alias("count"))
    )
    expected = {name: table.build(ledger) for name, table in gold.TABLES.items()}
    mismatches = diff_gold_tables(tables, expected).filter(
        "added_rows + removed_rows + changed_rows > 0"
    )
    violations = {
        "scope": cashflow.filter(col(MONTH) < f"{policy.window_start:%Y-%m}"),
        "duplicate_keys": ledger.groupBy(DEDUP_KEY).count().filter("count > 1"),
        "inflow_expense": ledger.filter(is_inflow_expense()),
        "excluded_spend": ledger.filter(is_non_spend_as_spend()),
        "formula": gold_checks.recompute_cashflow(cashflow).filter("mismatch"),
        "other_share": other_shares.filter(
            col("share") > policy.max_unclassified_share
        ),
        "review_load": reviews.filter(col("count") > policy.max_monthly_reviews),
        "gold_vs_ledger": mismatches,
    }
    return union_by_name(
        df.agg(lit(name).alias("check_name"), row_count().alias("violation_count"))
        for name, df in violations.items()
    )


def summarise_tables(tables: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Return the row count, month range and measure total of each table, including empty ones."""

    def summarise_table(name: str, df: DataFrame, measure: Column) -> DataFrame:
        month = col(MONTH) if MONTH in df.columns else lit(None).cast("string")
        return df.agg(
            lit(name).alias("name"),
            row_count().alias("row_count"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            total(measure.cast("double")).alias("total"),
        )

    return union_by_name(
        summarise_table(name, *table) for name, table in tables.items()
    )


def _align_by_key(name: str, published: DataFrame, candidate: DataFrame) -> DataFrame:
    """Return one row per key found on either side. Tables without measures are keyed on all columns."""
    table = gold.TABLES[name]
    is_candidate = col("is_candidate")

    def has_changed(measure: str) -> Column:
        old, new = (
            F.max(when(side, col(measure))) for side in (~is_candidate, is_candidate)
        )
        return coalesce(F.abs(new - old) >= TOLERANCE, old.isNull() != new.isNull())

    sides = [(published, False), (candidate, True)]
    primary_measure = col(table.headline).cast("double")
    return (
        union_by_name(df.withColumn("is_candidate", lit(side)) for df, side in sides)
        .groupBy(
            *(column for column in candidate.columns if column not in table.figures)
        )
        .agg(
            lit(name).alias("table_name"),
            count_if(~is_candidate).alias("published_rows"),
            count_if(is_candidate).alias("candidate_rows"),
            total(primary_measure, where=~is_candidate).alias("published_total"),
            total(primary_measure, where=is_candidate).alias("candidate_total"),
            reduce(or_, map(has_changed, table.figures), lit(False)).alias("moved"),
        )
    )
