"""Jobs that process uploaded CSV statements through the Bronze, Silver and Gold layers."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthbook.operators import (
    canonical,
    gold_checks,
    households,
    review,
    statement_checks,
    statements,
)
from hearthbook.plans.batch import steps
from hearthbook.plans.books import DRY_RUN_CONFIG, PipelineContext, JobConfig
from hearthbook.plans.review.queries import INVALID_DECISIONS_TABLE
from hearthbook.plans.statements.bronze import loaded_bronze
from hearthbook.sources.folders import materialize
from hearthbook.sources.intake import iter_new_file_batches
from hearthbook.sources.schemas import SILVER
from hearthbook.sources.splits import read_in_small_splits
from hearthbook.sources.tables import AppendTable
from hearthbook.sources.warehouse import Warehouse
from hearthbook.vocabulary import DEDUP_KEY

STATEMENT_SILVER = "statement_silver"
STATEMENT_CASHFLOW = "statement_monthly_cashflow"
MERGED_SILVER = "silver_merged"
PUBLISHED_SILVER = "silver_with_uploads"


def statement_csv_ingest(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Ingest five bank and card statement formats into one typed table, quarantining bad lines."""
    with loaded_bronze(PipelineContext(spark, data_dir, setup)) as bronze:
        return bronze.accepted()


def statement_rejects(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Ingest statements and return the quarantined lines with their rejection reasons."""
    with loaded_bronze(PipelineContext(spark, data_dir, setup)) as bronze:
        return bronze.quarantine()


def statement_normalize(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Normalize statement lines into Silver, distinguishing spend and income from transfers."""
    ctx = PipelineContext(spark, data_dir, setup)
    with loaded_bronze(ctx) as bronze:
        normalized = statements.normalize(bronze.accepted(), ctx.accounts)
        ctx.warehouse.replace(STATEMENT_SILVER, statements.to_silver_schema(normalized))
        return normalized


def statement_merge_into_silver(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Append new, deduplicated uploaded transactions to Silver and return a summary per file.

    The warehouse copy of Silver first ingests new Silver files, or is fully refreshed if Silver was
    rewritten. New lines are then appended atomically, so a later run never sees a partial write.
    """
    ctx = PipelineContext(spark, data_dir, setup)
    with loaded_bronze(ctx) as bronze:
        silver = AppendTable(ctx.warehouse, MERGED_SILVER, SILVER)
        batches = iter_new_file_batches(
            ctx, "silver_transactions", ctx.warehouse, MERGED_SILVER
        )
        for label, batch_df in batches:
            silver.append(batch_df, label)
        accepted = bronze.accepted()
        normalized = statements.normalize(accepted, ctx.accounts)
        new_lines = materialize(statements.find_new_lines(normalized, silver.read()))
        inserts = statements.keep_latest_uploads(new_lines, ctx.files)
        if not new_lines.isEmpty():
            run_id = f"run_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
            silver.append(statements.to_silver_schema(inserts, run_id), run_id)
        return statements.summarize_merge(ctx.files, accepted, new_lines, inserts)


def uploads_to_published_gold(
    spark: SparkSession,
    data_dir: str,
    setup: JobConfig = DRY_RUN_CONFIG,
    enforce_gate: bool = False,
) -> DataFrame:
    """Publish Gold from Silver, uploaded lines missing from Silver, and review decisions.

    Missing lines are recomputed on every run, so each line counts once even if it is re-uploaded
    or later ingested by a loader. Returns the monthly overview shown on dashboards.
    """
    ctx = PipelineContext(spark, data_dir, setup)
    warehouse = ctx.warehouse
    source_silver = ctx.verified("silver_transactions")
    with warehouse.exclusive(steps.JOB), loaded_bronze(ctx) as bronze:
        new_lines = statements.find_new_lines(
            statements.normalize(bronze.accepted(), ctx.accounts), source_silver
        )
        run_id = f"{source_silver.agg(F.max('run_id')).first()[0] or ''}+uploads"
        inserts = statements.to_silver_schema(
            statements.keep_latest_uploads(new_lines, ctx.files), run_id
        )
        silver = _replace_silver(
            warehouse, PUBLISHED_SILVER, source_silver.unionByName(inserts)
        )

        classified = canonical.build_classified(silver, ctx.policy)
        latest_decisions = review.get_latest_decisions(ctx.decisions)
        reviewed = review.apply_latest_decisions(
            review.add_decision_columns(classified), latest_decisions
        )
        build = steps.write_draft_build(reviewed.select(classified.columns), warehouse)
        warehouse.replace(
            INVALID_DECISIONS_TABLE,
            review.find_invalid_decisions(ctx.decisions, build.ledger),
        )

        published = steps.publish(build, warehouse, ctx.policy, enforce_gate)
        steps.create_persistent_stage_views(
            silver, warehouse.full_name(PUBLISHED_SILVER), warehouse, ctx.policy
        )
        return gold_checks.build_monthly_overview(
            published,
            uploaded_rows=build.ledger.filter(col("run_id") == run_id),
            decided_rows=build.ledger.join(latest_decisions, DEDUP_KEY, "left_semi"),
        ).withColumn("gate_fail_count", steps.failed_checks(warehouse))


def statement_to_monthly_cashflow(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Refresh Bronze, Silver and Gold household cashflow using only the uploaded statements."""
    ctx = PipelineContext(spark, data_dir, setup)
    with loaded_bronze(ctx) as bronze:
        normalized = statements.normalize(bronze.accepted(), ctx.accounts)
        transactions = statements.to_silver_schema(normalized)
        silver = _replace_silver(ctx.warehouse, STATEMENT_SILVER, transactions)
        ledger = canonical.build_ledger(silver, ctx.policy)
        cashflow = households.monthly_cashflow(ledger, ctx.accounts)
        return ctx.warehouse.replace(STATEMENT_CASHFLOW, cashflow)


def statement_reuploads(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Find statement files that were uploaded more than once, regardless of file name."""
    ctx = PipelineContext(spark, data_dir, setup)
    return statement_checks.detect_reuploads(ctx.files, ctx.lines)


def statement_balance_breaks(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Ingest statements and detect missing lines from running balance mismatches."""
    with loaded_bronze(PipelineContext(spark, data_dir, setup)) as bronze:
        return statement_checks.find_balance_mismatches(bronze.accepted())


def statement_month_balances(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Ingest statements and detect balance discrepancies between consecutive months."""
    with loaded_bronze(PipelineContext(spark, data_dir, setup)) as bronze:
        return statement_checks.compute_monthly_balances(bronze.accepted())


def unbacked_transactions(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Ingest statements and return ledger rows with no match in their account's statement."""
    ctx = PipelineContext(spark, data_dir, setup)
    with loaded_bronze(ctx) as bronze:
        return statement_checks.find_unmatched_ledger_rows(
            ctx.ledger, bronze.accepted()
        )


def _replace_silver(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a Silver table and read it back in the small splits that deduplication needs."""
    warehouse.replace(name, df)
    return read_in_small_splits(
        warehouse.spark, lambda spark: spark.table(warehouse.full_name(name))
    )
