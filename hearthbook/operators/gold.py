"""Builders for the seven Gold dashboard tables and two supplementary monthly reports."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

from hearthbook.functions.measures import row_count, share, total
from hearthbook.functions.transactions import is_kind, is_real_spend, queue_reason
from hearthbook.operators.groups import top_n_per_group
from hearthbook.vocabulary import MONTH, OTHER_CATEGORY, UNCLASSIFIED_CATEGORY

# Transaction columns shown in the review queue.
REVIEW_COLUMNS = (
    MONTH,
    "txn_date",
    "source_name",
    "source_type",
    "owner_scope",
    "direction",
    "transaction_kind",
    "amount_abs",
    "merchant_raw",
    "description_raw",
    "review_reason",
    "run_id",
)


def cashflow(ledger: DataFrame) -> DataFrame:
    """Compute income, real spend and net cashflow per month.

    Non-matching rows contribute 0, so a sum is null only if every row matches and has a null amount.
    """

    def sum_if(condition: Column) -> Column:
        return F.sum(when(condition, col("amount_abs")).otherwise(0))

    income = sum_if(is_kind("income"))
    spend = sum_if(is_real_spend())
    return ledger.groupBy(MONTH).agg(
        income.alias("income_amount"),
        spend.alias("real_spend_amount"),
        (income - spend).alias("net_cashflow"),
    )


def savings_estimate(ledger: DataFrame) -> DataFrame:
    """Estimate savings conservatively as net cashflow. Investments are neither spend nor savings."""
    return cashflow(ledger).withColumnRenamed("net_cashflow", "estimated_savings")


def spend_by_category(ledger: DataFrame) -> DataFrame:
    """Sum real spend per month and two-level category."""
    return _aggregate_spend(
        ledger, category_lv1=OTHER_CATEGORY, category_lv2=UNCLASSIFIED_CATEGORY
    )


def spend_by_owner(ledger: DataFrame) -> DataFrame:
    """Sum real spend per month and owner scope."""
    return _aggregate_spend(ledger, owner_scope="unknown")


def completeness(ledger: DataFrame) -> DataFrame:
    """Count all transactions per month and completeness status, including null statuses."""
    return ledger.groupBy(MONTH, "data_completeness_status").agg(
        row_count().alias("row_count")
    )


def review_counts(ledger: DataFrame) -> DataFrame:
    """Count flagged transactions per month and review reason."""
    return (
        ledger.filter("needs_review_flag")
        .groupBy(MONTH, queue_reason().alias("review_reason"))
        .agg(row_count().alias("review_count"))
    )


def review_detail(ledger: DataFrame) -> DataFrame:
    """Return the transactions flagged for review."""
    return ledger.filter("needs_review_flag").selectExpr(*REVIEW_COLUMNS)


class GoldTableSpec(NamedTuple):
    """A Gold table's build function and its primary measure column, ``headline``.

    ``figures`` lists the summed measure columns. The remaining columns define the table's grain.
    """

    build: Callable[[DataFrame], DataFrame]
    headline: str
    figures: tuple[str, ...]


_FLOW_COLUMNS = ("income_amount", "real_spend_amount")

TABLES = {
    "monthly_cashflow": GoldTableSpec(
        cashflow, "net_cashflow", (*_FLOW_COLUMNS, "net_cashflow")
    ),
    "monthly_spend_by_category": GoldTableSpec(
        spend_by_category, "spend_amount", ("spend_amount",)
    ),
    "monthly_spend_by_owner": GoldTableSpec(
        spend_by_owner, "spend_amount", ("spend_amount",)
    ),
    "monthly_savings_estimate": GoldTableSpec(
        savings_estimate, "estimated_savings", (*_FLOW_COLUMNS, "estimated_savings")
    ),
    "data_completeness": GoldTableSpec(completeness, "row_count", ("row_count",)),
    "review_queue_count": GoldTableSpec(
        review_counts, "review_count", ("review_count",)
    ),
    "review_queue_detail": GoldTableSpec(review_detail, "amount_abs", ()),
}


def top_category(ledger: DataFrame) -> DataFrame:
    """Return each month's highest-spend level-1 category and its share of monthly spend."""
    spend = ledger.filter(is_real_spend())
    return top_n_per_group(
        spend, [MONTH], "category_lv1", {"spend_amount": total()}, limit=1
    ).select(
        MONTH,
        "category_lv1",
        "spend_amount",
        share("spend_amount", "group_total").alias("spend_share"),
    )


def compute_kind_distribution(ledger: DataFrame) -> DataFrame:
    """Count transactions and sum amounts per month, kind and direction."""
    return (
        ledger.withColumn("direction", lower("direction"))
        .fillna("missing", ["transaction_kind", "direction"])
        .groupBy(MONTH, "transaction_kind", "direction")
        .agg(
            row_count().alias("row_count"),
            total("amount_abs").alias("amount_abs"),
            total("amount_signed").alias("amount_signed"),
        )
    )


def _aggregate_spend(ledger: DataFrame, **keys_with_defaults: str) -> DataFrame:
    return (
        ledger.filter(is_real_spend())
        .fillna(keys_with_defaults)
        .groupBy(MONTH, *keys_with_defaults)
        .agg(F.sum("amount_abs").alias("spend_amount"))
    )
