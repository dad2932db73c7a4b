"""Estimates, suggestions and forecasts. These jobs do not modify the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import estimates, households, models
from hearthbook.plans.books import DRY_RUN_CONFIG, PipelineContext, JobConfig

# Models train on data before this date; the remaining months are held out for evaluation.
TRAINING_CUTOFF = date(2026, 3, 1)


def approx_spend_quantiles(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Estimate expense amount quantiles per month and category, for setting thresholds.

    Each estimate is an observed amount with a rank error of at most 0.05% of the row count.
    """
    return estimates.estimate_spend_quantiles(
        PipelineContext(spark, data_dir, setup).ledger
    )


def approx_duplicate_factor(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Estimate Silver's duplication factor per month in a single scan, without a rebuild.

    Row counts are exact. Distinct key and merchant counts have a standard error below 1%.
    """
    return estimates.duplicate_factor(PipelineContext(spark, data_dir, setup).keyed)


def category_suggestion_model(
    spark: SparkSession,
    data_dir: str,
    setup: JobConfig = DRY_RUN_CONFIG,
    train_before: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on expenses ingested with a category and suggest categories for the rest.

    Expenses on or after ``train_before`` are held out to test the model against known categories.
    """
    return models.suggest_categories(
        PipelineContext(spark, data_dir, setup).classified, train_before
    )


def review_kind_model(
    spark: SparkSession,
    data_dir: str,
    setup: JobConfig = DRY_RUN_CONFIG,
    train_before: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on past review decisions to predict the kind of each flagged transaction.

    Rows on or after ``train_before`` are held out to test the model against their decisions.
    """
    ctx = PipelineContext(spark, data_dir, setup)
    return models.predict_review_kinds(ctx.ledger, ctx.decisions, train_before)


def household_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    setup: JobConfig = DRY_RUN_CONFIG,
    month: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Forecast each household's real spend for ``month`` and return it with the actual value.

    The forecast is the median of the household's earlier months.
    """
    ctx = PipelineContext(spark, data_dir, setup)
    return models.forecast_spend(
        households.monthly_cashflow(ctx.ledger, ctx.accounts), month
    )
