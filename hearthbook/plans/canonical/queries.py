"""Canonical layer stages and reports on their transformations."""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import audits, explanations, silver_checks
from hearthbook.plans.books import DRY_RUN_CONFIG, PipelineContext, JobConfig
from hearthbook.vocabulary import DEDUP_KEY

QUARANTINE_TABLE = "silver_quarantine"


def canonical_typed(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Return Silver rows in the analysis window with parsed dates, a month key and signed amounts."""
    return PipelineContext(spark, data_dir, config).typed


def canonical_dedup_key(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Count the rows and ingestion runs for each deduplication key."""
    return audits.count_rows_per_key(PipelineContext(spark, data_dir, config).keyed)


def canonical_deduped(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Deduplicate transactions, keeping the record with the highest run ID."""
    return PipelineContext(spark, data_dir, config).deduped


def canonical_categories(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Return each transaction's two category levels and the number of the matched rule."""
    classified = PipelineContext(spark, data_dir, config).classified
    return classified.select(DEDUP_KEY, "rule_no", "category_lv1", "category_lv2")


def canonical_reclassified(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Return one ledger row per transaction, with corrected kind, spend, review and category fields."""
    return PipelineContext(spark, data_dir, config).ledger


def canonical_qa(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Return each transaction's QA issue before and after reclassification, to audit corrections."""
    return explanations.compare_issues_before_after(
        PipelineContext(spark, data_dir, config).classified
    )


def qa_issue_counts(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Count both QA issue types per month at the typed, deduped and reclassified stages."""
    ctx = PipelineContext(spark, data_dir, config)
    return explanations.count_issues(ctx.typed, ctx.classified)


def qa_issue_counts_before(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Count QA issues per account before reclassification, to identify faulty loaders."""
    return explanations.count_loaded_issues(
        PipelineContext(spark, data_dir, config).deduped
    )


def category_rule_hits(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Return the transaction count and total amount classified by each category rule."""
    return explanations.count_rule_hits(
        PipelineContext(spark, data_dir, config).classified, config.policy
    )


def kind_transitions(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Count transactions by reclassification rule, original kind and resulting kind."""
    return explanations.count_kind_transitions(
        PipelineContext(spark, data_dir, config).classified
    )


def income_by_origin(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Split each month's income into keyword-matched and assumed amounts.

    Any inflow recorded as an expense is reclassified as income without review, even a card refund.
    """
    return explanations.summarise_income_origins(
        PipelineContext(spark, data_dir, config).classified
    )


def scope_rejects(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Count the rows excluded from the ledger, and quarantine those without a parseable date."""
    ctx = PipelineContext(spark, data_dir, config)
    with ctx.warehouse.exclusive(QUARANTINE_TABLE):
        ctx.warehouse.replace(QUARANTINE_TABLE, silver_checks.undated(ctx.silver))
    return silver_checks.scope_reject_counts(ctx.silver, ctx.policy)


def legacy_spend_bridge(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Reconcile total ingested expenses to actual spend for each month."""
    ctx = PipelineContext(spark, data_dir, config)
    return explanations.build_spend_bridge(ctx.silver, ctx.deduped, ctx.policy)
