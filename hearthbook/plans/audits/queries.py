"""Audits of deduplication and ingestion runs."""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import audits
from hearthbook.plans.books import DRY_RUN_CONFIG, PipelineContext, JobConfig


def duplicate_conflicts(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Find transactions whose duplicates have conflicting values that deduplication discards."""
    return audits.find_conflicting_duplicates(
        PipelineContext(spark, data_dir, config).keyed
    )


def unstable_txn_ids(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Find IDs shared by distinct transactions, which deduplication collapses into one row."""
    return audits.find_unstable_ids(PipelineContext(spark, data_dir, config).typed)


def lost_transactions(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Find transactions dropped from the ledger because of an ID collision."""
    return audits.lost_transactions(PipelineContext(spark, data_dir, config).keyed)


def late_arrivals_by_run(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Summarize the new transactions in each ingestion run and how late they arrived."""
    ctx = PipelineContext(spark, data_dir, config)
    return audits.summarise_late_arrivals(ctx.keyed, ctx.runs)


def run_order_audit(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Find transactions where lexicographic ordering of run IDs kept a stale record."""
    ctx = PipelineContext(spark, data_dir, config)
    return audits.find_stale_survivors(ctx.keyed, ctx.runs)


def cashflow_restatements(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Compute monthly income and spend as of each ingestion run, to show when totals stabilized."""
    ctx = PipelineContext(spark, data_dir, config)
    return audits.compute_restatements(ctx.keyed, ctx.runs, ctx.policy)
