"""Batch jobs that update stored tables incrementally, one load at a time.

``boundaries`` split rows into loads by the start date of their ingest run. Each job run reads only
unprocessed Silver files, so rows may arrive for any load at any time. If a processed file has been
removed or rewritten, the job falls back to a full refresh.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnull, when, zeroifnull

from hearthbook.operators import gold, households, loads
from hearthbook.plans.books import DRY_RUN_CONFIG, PipelineContext, JobConfig
from hearthbook.plans.incremental.stores import DedupedStore, IncrementalCashflow
from hearthbook.sources.intake import iter_new_file_batches
from hearthbook.sources.keyed_table import KeyedTable
from hearthbook.sources.tables import FULL_WRITE, OverwriteTable
from hearthbook.vocabulary import DEDUP_KEY, MONTH

DEDUPED_TABLE = "canonical_deduped_store"
CASHFLOW_TABLE = "household_cashflow"
RETRACTED_LEDGER = "retracted_ledger"
RETRACTED_CASHFLOW = "retracted_monthly_cashflow"


def canonical_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    setup: JobConfig = DRY_RUN_CONFIG,
    boundaries: Sequence[date] = (date(2026, 1, 1), date(2026, 4, 1)),
) -> DataFrame:
    """Incrementally upsert Silver into a deduplicated table, one load at a time."""
    ctx = PipelineContext(spark, data_dir, setup)
    with ctx.warehouse.exclusive(DEDUPED_TABLE):
        store = DedupedStore(ctx.warehouse, DEDUPED_TABLE, ctx.policy)
        for batch_label, load in _iter_new_loads(
            ctx, DEDUPED_TABLE, boundaries, store.table.clear
        ):
            store.absorb(load.rows, load.number, batch_label)
        return store.table.read().select(
            DEDUP_KEY,
            "run_id",
            "source_name",
            "txn_date",
            "amount_raw",
            "transaction_kind",
            "category_lv1",
            "first_load",
            "winning_load",
        )


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    setup: JobConfig = DRY_RUN_CONFIG,
    boundaries: Sequence[date] = (date(2026, 4, 1),),
) -> DataFrame:
    """Incrementally refresh household cashflow and return the months restated by the last load.

    A newer record can move a transaction to another month or account, so aggregates can disappear.
    The state before the last load has its own table because late-arriving rows can still change it.
    """
    ctx = PipelineContext(spark, data_dir, setup)

    def refresh_cashflow(table_name: str, last_load: int) -> DataFrame:
        cashflow = IncrementalCashflow(ctx.warehouse, table_name, ctx.policy)
        cashflow.follow(ctx.accounts)
        for batch_label, load in _iter_new_loads(
            ctx, table_name, boundaries, cashflow.clear
        ):
            if load.number <= last_load:
                cashflow.absorb(load.rows, f"{batch_label}-load-{load.number}")
        return cashflow.table.read()

    with ctx.warehouse.exclusive(CASHFLOW_TABLE):
        previous = refresh_cashflow(
            f"{CASHFLOW_TABLE}_before_{max(boundaries):%Y%m%d}", len(boundaries)
        )
        return households.find_restatements(
            previous, refresh_cashflow(CASHFLOW_TABLE, len(boundaries) + 1)
        )


def failed_run_retraction(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Retract failed runs' rows from the stored ledger and cashflow, and return the changes.

    Records superseded by a retracted row are restored. Only affected keys and months are
    recomputed. The stored ledger is first synced with Silver if any input has changed.
    """
    ctx = PipelineContext(spark, data_dir, setup)
    tracked_columns = [
        "run_id",
        MONTH,
        "transaction_kind",
        "is_spend_target",
        "amount_abs",
    ]
    with ctx.warehouse.exclusive(RETRACTED_LEDGER):
        ledger = KeyedTable(
            ctx.warehouse,
            RETRACTED_LEDGER,
            ctx.ledger.schema,
            [DEDUP_KEY],
            tracked_columns,
        )
        cashflow = OverwriteTable(ctx.warehouse, RETRACTED_CASHFLOW)
        label = ledger.label_for(ctx.listing("silver_transactions", "ingest_runs"))
        retraction_label = f"{label}-withdrawn"
        if not ledger.has(retraction_label):
            ledger.mirror(ctx.ledger, label)
            cashflow.replace(gold.cashflow(ledger.read()))
            failed_runs = ctx.runs.filter("status = 'failed'")
            replacements = loads.successors(
                ledger.read(), ctx.silver, failed_runs, ctx.policy
            )
            ledger.merge(replacements, retraction_label, delete_if=isnull(MONTH))

        changes = ledger.changes(retraction_label)
        affected_months = changes.select(
            explode(array(MONTH, f"old_{MONTH}")).alias(MONTH)
        ).distinct()
        corrected = gold.cashflow(
            ledger.read().join(affected_months, MONTH, "left_semi")
        )
        cashflow.replace(
            cashflow.read().join(affected_months, MONTH, "left_anti").union(corrected)
        )

    def build_change_columns(output_prefix: str, input_prefix: str) -> list[Column]:
        run_id, month, kind, is_spend, amount = (
            col(input_prefix + column) for column in tracked_columns
        )
        spend = when(is_spend, zeroifnull(amount)).when(~is_spend, 0)
        fields = {"run_id": run_id, "month": month, "kind": kind, "spend": spend}
        return [
            value.alias(f"{output_prefix}_{field}") for field, value in fields.items()
        ]

    action = (
        when(col("action") == "delete", "removed").otherwise("restored").alias("action")
    )
    return changes.select(
        DEDUP_KEY,
        action,
        *build_change_columns("old", "old_"),
        *build_change_columns("new", ""),
    )


def _iter_new_loads(
    ctx: PipelineContext,
    job: str,
    boundaries: Sequence[date],
    clear: Callable[[str], None],
) -> Iterator[tuple[str, loads.Load]]:
    """Yield each new file batch's loads, calling ``clear`` with a label before a full refresh."""
    for label, batch_df in iter_new_file_batches(
        ctx, "silver_transactions", ctx.warehouse, job
    ):
        batch_label = label.removeprefix(f"{FULL_WRITE}-")
        if batch_label != label:
            clear(f"{batch_label}-load-0")
        for load in loads.split_by_run_start(batch_df, ctx.runs, boundaries):
            yield batch_label, load
