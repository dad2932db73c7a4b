"""Individual Gold queries. Each of the seven table builds overwrites its table and reads it back."""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import gold
from hearthbook.plans.batch.steps import JOB
from hearthbook.plans.books import DRY_RUN_CONFIG, PipelineContext, JobConfig
from hearthbook.sources.bundle import TableGroup
from hearthbook.vocabulary import BUILD_SUFFIX, BUILD_TABLE_GROUP


def monthly_cashflow(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Compute monthly income, actual spend and net cashflow, excluding duplicates and transfers."""
    return _replace("monthly_cashflow", PipelineContext(spark, data_dir, config))


def monthly_spend_by_category(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Aggregate actual spend by month and two-level category."""
    return _replace(
        "monthly_spend_by_category", PipelineContext(spark, data_dir, config)
    )


def monthly_spend_by_owner(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Aggregate actual spend by month and owner scope (family or personal)."""
    return _replace("monthly_spend_by_owner", PipelineContext(spark, data_dir, config))


def monthly_savings_estimate(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Estimate monthly savings conservatively as income minus actual spend."""
    return _replace(
        "monthly_savings_estimate", PipelineContext(spark, data_dir, config)
    )


def data_completeness(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Count each month's transactions from complete and incomplete source data."""
    return _replace("data_completeness", PipelineContext(spark, data_dir, config))


def review_queue_count(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Count transactions that need manual review, by month and reason."""
    return _replace("review_queue_count", PipelineContext(spark, data_dir, config))


def review_queue_detail(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """List transactions that need manual review, with the details a reviewer needs."""
    return _replace("review_queue_detail", PipelineContext(spark, data_dir, config))


def top_category_by_month(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Return the category with the highest spend in each month."""
    return gold.top_category(PipelineContext(spark, data_dir, config).ledger)


def transaction_kind_distribution(
    spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Break down monthly transaction counts and amounts by kind and direction."""
    return gold.compute_kind_distribution(
        PipelineContext(spark, data_dir, config).ledger
    )


def _replace(name: str, ctx: PipelineContext) -> DataFrame:
    with ctx.warehouse.exclusive(JOB):
        df = gold.TABLES[name].build(ctx.ledger)
        return TableGroup(ctx.warehouse, BUILD_TABLE_GROUP).amend(
            name + BUILD_SUFFIX, df
        )
