"""Streaming jobs. Each resumes from its checkpoint when rerun on the same warehouse.

There is no watermark, because a duplicate of a transaction may arrive months late and must still
be processed. Per-transaction state lives in the stored tables rather than in executor memory.
Reference tables are reloaded for every micro-batch to pick up rows added since the stream started.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthbook.operators import canonical, silver_checks
from hearthbook.operators.groups import union_by_name
from hearthbook.plans.books import DRY_RUN_CONFIG, PipelineContext, JobConfig
from hearthbook.plans.incremental import stores
from hearthbook.plans.statements.bronze import LineStore
from hearthbook.sources.tables import OverwriteTable, empty_dataframe
from hearthbook.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from hearthbook.vocabulary import DEDUP_KEY, MONTH

RECEIPTS_TABLE = "statement_receipts"
LEDGER_TABLE = "live_ledger"
CASHFLOW_TABLE = "live_cashflow"
REVIEW_QUEUE_TABLE = "live_review_queue"
RUN_QUALITY_TABLE = "live_run_quality"


def stream_statement_ingest(
    spark: SparkSession,
    data_dir: str,
    setup: JobConfig = DRY_RUN_CONFIG,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest or quarantine statement lines as they arrive, and maintain a receipt for each file."""
    ctx = PipelineContext(spark, data_dir, setup)
    with ctx.warehouse.exclusive(LineStore.JOB):
        receipts = stores.IncrementalReceipts(ctx.warehouse, RECEIPTS_TABLE)

        def process_batch(lines_df: DataFrame, label: str) -> None:
            receipts.absorb(lines_df, ctx.read("statement_files"), label)

        lines_stream = ctx.stream("statement_lines", pace.files_per_batch)
        run_stream(lines_stream, process_batch, ctx.warehouse, RECEIPTS_TABLE, pace)
        return receipts.read()


def stream_canonical_upsert(
    spark: SparkSession,
    data_dir: str,
    setup: JobConfig = DRY_RUN_CONFIG,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert transactions into a ledger that matches a full rebuild, regardless of arrival order."""
    ctx = PipelineContext(spark, data_dir, setup)
    with ctx.warehouse.exclusive(LEDGER_TABLE):
        ledger = stores.IncrementalLedger(ctx.warehouse, LEDGER_TABLE, ctx.policy)
        run_stream(
            _stream_recent_silver(ctx, pace),
            ledger.absorb,
            ctx.warehouse,
            LEDGER_TABLE,
            pace,
        )
        return ledger.read().select(
            DEDUP_KEY,
            "run_id",
            "source_name",
            "txn_date",
            MONTH,
            "amount_signed",
            "transaction_kind",
            "category_lv1",
            "category_lv2",
            "is_spend_target",
            "needs_review_flag",
            "review_reason",
        )


def stream_monthly_cashflow(
    spark: SparkSession,
    data_dir: str,
    setup: JobConfig = DRY_RUN_CONFIG,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain monthly household cashflow, retracting the amounts of superseded records."""
    ctx = PipelineContext(spark, data_dir, setup)
    with ctx.warehouse.exclusive(CASHFLOW_TABLE):
        cashflow = stores.IncrementalCashflow(ctx.warehouse, CASHFLOW_TABLE, ctx.policy)

        def process_batch(silver_df: DataFrame, label: str) -> None:
            cashflow.follow(ctx.read("source_accounts"))
            cashflow.absorb(silver_df, label)

        run_stream(
            _stream_recent_silver(ctx, pace),
            process_batch,
            ctx.warehouse,
            CASHFLOW_TABLE,
            pace,
        )
        return cashflow.read()


def stream_review_queue(
    spark: SparkSession,
    data_dir: str,
    setup: JobConfig = DRY_RUN_CONFIG,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the open review queue: add flagged transactions and clear them on a decision."""
    ctx = PipelineContext(spark, data_dir, setup)
    silver_stream = _stream_recent_silver(ctx, pace)
    decisions_stream = ctx.stream("review_decisions", pace.files_per_batch)
    # Use one query for both streams, so that they share a checkpoint and the queue has one writer.
    events_stream = union_by_name(
        [silver_stream, decisions_stream.withColumn("is_decision", lit(True))]
    )
    with ctx.warehouse.exclusive(REVIEW_QUEUE_TABLE):
        queue = stores.IncrementalReviewQueue(
            ctx.warehouse, REVIEW_QUEUE_TABLE, ctx.policy
        )

        def process_batch(events_df: DataFrame, label: str) -> None:
            queue.absorb(
                events_df.filter("is_decision IS NULL"),
                events_df.filter("is_decision"),
                label,
            )

        run_stream(
            events_stream, process_batch, ctx.warehouse, REVIEW_QUEUE_TABLE, pace
        )
        return queue.read()


def stream_run_quality(
    spark: SparkSession,
    data_dir: str,
    setup: JobConfig = DRY_RUN_CONFIG,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count data quality issues per ingest run as its rows arrive.

    This is a streaming aggregation with one small row of state per run.
    """
    ctx = PipelineContext(spark, data_dir, setup)
    silver_stream = ctx.stream("silver_transactions", pace.files_per_batch)
    counts_stream = silver_checks.summarize_run_quality(silver_stream, ctx.policy)
    with ctx.warehouse.exclusive(RUN_QUALITY_TABLE):
        table = OverwriteTable(ctx.warehouse, RUN_QUALITY_TABLE)

        def process_batch(all_runs_df: DataFrame, _label: str) -> None:
            table.replace(all_runs_df)

        run_stream(
            counts_stream,
            process_batch,
            ctx.warehouse,
            RUN_QUALITY_TABLE,
            pace,
            output_mode="complete",
        )
        return (
            table.reopen()
            if table.versions
            else empty_dataframe(spark, counts_stream.schema)
        )


def _stream_recent_silver(ctx: PipelineContext, pace: TriggerConfig) -> DataFrame:
    """Prefilter the Silver stream, since a micro-batch filter is not pushed down to the scan."""
    silver_stream = ctx.stream("silver_transactions", pace.files_per_batch)
    return canonical.prefilter_to_window(silver_stream, ctx.policy)
