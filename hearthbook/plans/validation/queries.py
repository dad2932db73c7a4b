"""Validation queries for Silver, the ledger and Gold.

With ``last_build``, the checks read the persisted ledger and Gold tables, so they can detect
corruption in those tables.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import gold, gold_checks, ledger_checks, silver_checks
from hearthbook.plans.books import DRY_RUN_CONFIG, PipelineContext, JobConfig
from hearthbook.plans.gold import queries as gold_queries


def silver_contract_violations(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Validate the raw Silver schema; count accepted-value and referential integrity violations."""
    ctx = PipelineContext(spark, data_dir, setup)
    silver_df = ctx.verified("silver_transactions")
    return silver_checks.count_violations(silver_df, ctx.accounts, ctx.runs)


def val_scope_range(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Check that Gold starts at the analysis window even though Silver contains older months."""
    ctx = PipelineContext(spark, data_dir, setup)
    cashflow_df = ctx.stored_gold("monthly_cashflow") or gold.cashflow(ctx.ledger)
    return silver_checks.compare_month_ranges(ctx.silver, cashflow_df)


def val_duplicate_key_count(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Count the duplicate keys remaining after deduplication. Expected to be zero."""
    return ledger_checks.duplicate_key_count(
        PipelineContext(spark, data_dir, setup).deduped
    )


def duplicates_before_after(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Return a histogram of occurrences per transaction, before and after deduplication."""
    ctx = PipelineContext(spark, data_dir, setup)
    return ledger_checks.compute_duplicate_histogram(
        before=ctx.keyed, after=ctx.deduped
    )


def val_inflow_expense_count(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Count the ledger inflows still classified as expenses. Expected to be zero."""
    return ledger_checks.inflow_expense_count(
        PipelineContext(spark, data_dir, setup).ledger
    )


def val_spend_exclusion(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Check that no non-spend kind counts as spend, and report the amount excluded per kind."""
    return ledger_checks.check_spend_exclusion(
        PipelineContext(spark, data_dir, setup).classified
    )


def val_cashflow_recomputed(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Check that net equals income minus spend in the stored monthly cashflow."""
    stored_df = PipelineContext(spark, data_dir, setup).stored_gold("monthly_cashflow")
    cashflow_df = stored_df or gold_queries.monthly_cashflow(spark, data_dir, setup)
    return gold_checks.recompute_cashflow(cashflow_df)


def val_other_share(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Return the monthly share of uncategorised spend, before and after applying the rules."""
    ctx = PipelineContext(spark, data_dir, setup)
    stored_df = ctx.stored_gold("monthly_spend_by_category")
    return ledger_checks.compute_uncategorised_share(ctx.classified, stored_df)


def val_review_distribution(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Rank review reasons per month and report how much the rules reduced the review queue."""
    ctx = PipelineContext(spark, data_dir, setup)
    stored_df = ctx.stored_gold("review_queue_count")
    return ledger_checks.rank_review_reasons(ctx.classified, stored_df)


def suspect_spend(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Measure real spend whose description suggests a card settlement, transfer, top-up or fee.

    The rules only reclassify inflows, so an outflow mislabelled by a loader still counts as spend.
    """
    return ledger_checks.suspect_spend(PipelineContext(spark, data_dir, setup).ledger)


def surviving_duplicate_spend(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Measure how much monthly spend is overstated by duplicates reloaded under a different key."""
    return ledger_checks.surviving_duplicate_spend(
        PipelineContext(spark, data_dir, setup).ledger
    )
