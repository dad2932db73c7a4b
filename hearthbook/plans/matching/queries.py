"""Matching and reconciliation of card settlements, transfers and refunds."""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import matched_groups, matching
from hearthbook.plans.books import DRY_RUN_CONFIG, PipelineContext, JobConfig


def card_settlement_reconciliation(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Reconcile card bills with bank debits to verify that excluding the debits loses no spend."""
    return matching.reconcile_settlements(
        PipelineContext(spark, data_dir, setup).ledger
    )


def internal_transfer_pairs(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Match the legs of transfers within a household and report unmatched outflows.

    Outflows are matched greedily in date order, each to the earliest unmatched inflow of the same
    amount on another account, up to three days later.
    """
    ctx = PipelineContext(spark, data_dir, setup)
    return matching.match_transfers(ctx.ledger, ctx.accounts)


def matched_group_assignment(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Recompute ``matched_group_id`` by matching card bills to debits and pairing transfer legs.

    Returns every ledger row with its role in a match and whether the amounts matched exactly.
    """
    ctx = PipelineContext(spark, data_dir, setup)
    return matched_groups.assign(ctx.ledger, ctx.accounts)


def matched_group_audit(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Audit the ingested matched groups for unbalanced or double-counted amounts."""
    return matched_groups.audit_matched_groups(
        PipelineContext(spark, data_dir, setup).ledger
    )


def refund_purchase_match(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Match each refund to its original purchase, which is still included in real spend."""
    return matching.match_refunds_to_purchases(
        PipelineContext(spark, data_dir, setup).ledger
    )


def refund_adjusted_spend(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Compute monthly household spend net of refunds, deducting each refunded purchase once."""
    ctx = PipelineContext(spark, data_dir, setup)
    return matching.spend_net_of_refunds(ctx.ledger, ctx.accounts)


def billing_month_crosswalk(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Aggregate card spend by transaction month and billing month to reconcile the two reports."""
    return matching.billing_crosswalk(PipelineContext(spark, data_dir, setup).ledger)
