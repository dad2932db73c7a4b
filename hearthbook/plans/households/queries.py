"""Household-level reporting, validation and publishing jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import gate, households
from hearthbook.plans.books import DRY_RUN_CONFIG, PipelineContext, JobConfig
from hearthbook.plans.households import publishing


def household_monthly_report(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Write each household's monthly summary: spend, savings, top category and open issues."""
    ctx = PipelineContext(spark, data_dir, setup)
    with ctx.warehouse.exclusive(publishing.JOB):
        report = households.build_monthly_report(ctx.ledger, ctx.accounts)
        return ctx.warehouse.replace(publishing.REPORT_TABLE, report)


def household_acceptance_gate(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Write the ten acceptance check results per household, the grain their thresholds assume."""
    ctx = PipelineContext(spark, data_dir, setup)
    with ctx.warehouse.exclusive(publishing.JOB):
        totals = gate.compute_household_totals(ctx.ledger, ctx.accounts)
        check_results = gate.validate_households(totals, ctx.accounts, ctx.policy)
        return ctx.warehouse.replace(publishing.GATE_TABLE, check_results)


def gated_household_publish(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Publish reports for households that pass the acceptance gate and hold back the rest."""
    ctx = PipelineContext(spark, data_dir, setup)
    return publishing.publish(ctx.ledger, ctx.accounts, ctx.warehouse, ctx.policy)


def household_outflow_breakdown(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Break down the difference between each household's total outflow and its real spend."""
    ctx = PipelineContext(spark, data_dir, setup)
    return households.compute_outflow_breakdown(ctx.ledger, ctx.accounts)


def household_savings_trend(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Compute each household's cumulative savings and spend trend."""
    ctx = PipelineContext(spark, data_dir, setup)
    return households.compute_savings_trend(
        households.monthly_cashflow(ctx.ledger, ctx.accounts)
    )


def month_to_date_spend(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Compare each household's month-to-date spend with the same period of the previous month."""
    ctx = PipelineContext(spark, data_dir, setup)
    return households.month_to_date(ctx.ledger, ctx.accounts)


def household_top_payees(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Return the top five payees by spend for each household and month."""
    ctx = PipelineContext(spark, data_dir, setup)
    return households.find_top_payees(ctx.ledger, ctx.accounts)


def source_month_gaps(
    spark: SparkSession,
    data_dir: str,
    setup: JobConfig = DRY_RUN_CONFIG,
    last_month: date = date(2026, 4, 1),
) -> DataFrame:
    """Report data gaps by account and month through ``last_month``, including empty months."""
    ctx = PipelineContext(spark, data_dir, setup)
    first_month = ctx.policy.window_start
    return households.compute_account_coverage(
        ctx.ledger, ctx.accounts, first_month, last_month
    )


def unusual_spend_months(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Find each household's high-spend outlier months and the largest expense in each."""
    ctx = PipelineContext(spark, data_dir, setup)
    return households.find_outlier_months(ctx.ledger, ctx.accounts)
