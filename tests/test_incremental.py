"""Incremental loads and micro-batches match a full rebuild regardless of batching or crashes."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from hearthbook import catalogue
from hearthbook.operators.households import find_restatements
from hearthbook.plans.books import PipelineContext, JobConfig
from hearthbook.plans.incremental import queries, stores
from hearthbook.sources.tables import Table
from hearthbook.streaming import queries as streams
from hearthbook.streaming.runner import TriggerConfig, run_stream
from hearthbook.vocabulary import DEDUP_KEY
from tests.builders import (
    account,
    decision,
    flagged_txn,
    make_input_df,
    make_silver,
    txn,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_dict, collect_rows
from tests.stops import reopen_in_new_session, run_with_crashes

BEFORE, AFTER = False, True


@pytest.mark.parametrize(
    ("name", "stops"),
    [
        ("stream_statement_ingest", [(1, AFTER), (2, BEFORE), (2, AFTER)]),
        ("stream_canonical_upsert", [(1, AFTER), (1, BEFORE), (1, AFTER)]),
        ("stream_monthly_cashflow", [(1, AFTER), (2, AFTER), (1, BEFORE), (1, AFTER)]),
        ("stream_review_queue", [(2, AFTER), (2, AFTER), (2, BEFORE), (1, AFTER)]),
        ("stream_run_quality", [(1, AFTER), (2, BEFORE), (1, AFTER)]),
    ],
)
def test_multi_batch_streams_recover_from_crashes(
    spark, messy_dir, warehouse, name, stops
):
    def run_job(target_warehouse):
        return catalogue.queries()[name](
            spark,
            messy_dir,
            JobConfig(target_warehouse),
            TriggerConfig(files_per_batch=1),
        )

    assert_matches_sql(run_with_crashes(run_job, warehouse, stops), name, messy_dir)
    assert_matches_sql(run_job(reopen_in_new_session(warehouse)), name, messy_dir)


@pytest.mark.parametrize(
    ("name", "stops"),
    [
        ("canonical_incremental_upsert", [(1, AFTER), (1, BEFORE), (2, AFTER)]),
        ("gold_incremental_refresh", [(1, AFTER), (2, AFTER), (5, AFTER), (2, AFTER)]),
        ("failed_run_retraction", [(1, AFTER), (2, BEFORE), (2, AFTER)]),
        ("review_decisions_merge", [(1, AFTER), (1, BEFORE), (1, AFTER)]),
    ],
)
def test_batch_merges_recover_from_crashes(spark, messy_dir, warehouse, name, stops):
    def run_job(target_warehouse):
        return catalogue.queries()[name](spark, messy_dir, JobConfig(target_warehouse))

    assert_matches_sql(run_with_crashes(run_job, warehouse, stops), name, messy_dir)


@pytest.mark.parametrize(
    "job", [queries.canonical_incremental_upsert, streams.stream_canonical_upsert]
)
def test_rerun_upserts_newly_arrived_rows(spark, tmp_path, kept, job):
    data_dir = write_tables(
        tmp_path, silver_transactions=[txn("a"), txn("b", run_id="run_3")]
    )
    job(spark, data_dir, kept)
    write_tables(
        tmp_path, silver_transactions=[txn(key, run_id="run_2") for key in "abc"]
    )
    run_id_by_key = collect_dict(job(spark, data_dir, kept), DEDUP_KEY, "run_id")
    assert run_id_by_key == {"a": "run_2", "b": "run_3", "c": "run_2"}


def test_new_boundary_does_not_reprocess_closed_loads(spark, messy_dir, kept):
    march, april = date(2026, 3, 1), date(2026, 4, 1)
    queries.canonical_incremental_upsert(spark, messy_dir, kept, [march])
    queries.canonical_incremental_upsert(spark, messy_dir, kept, [march, april])
    table = stores.DedupedStore(kept.warehouse, queries.DEDUPED_TABLE).table
    assert table.labels == ["delivery-1-load-1", "delivery-1-load-2"]


def test_stream_misses_no_rows_after_checkpoint_loss(spark, tmp_path, warehouse):
    ledger = stores.IncrementalLedger(warehouse, "ledger")
    for key in "ab":
        ctx = PipelineContext(
            spark, write_tables(tmp_path, silver_transactions=[txn(key)])
        )
        run_stream(
            ctx.stream("silver_transactions"),
            ledger.absorb,
            warehouse,
            f"checkpoint_{key}",
        )
    assert collect_rows(ledger.read(), DEDUP_KEY) == [("a",), ("b",)]


def test_running_stream_picks_up_new_accounts(spark, tmp_path, kept):
    def add_account_with_purchase(account_no: int) -> str:
        write_tables(
            tmp_path, source_accounts=[account(f"card_{account_no}", account_no)]
        )
        return write_tables(
            tmp_path,
            silver_transactions=[
                txn(f"{account_no}", source_name=f"card_{account_no}")
            ],
        )

    def await_batches(count: int) -> None:
        deadline = time.monotonic() + 120
        while len(Table(kept.warehouse, streams.CASHFLOW_TABLE).versions) < count:
            assert time.monotonic() < deadline and not job.done()
            time.sleep(0.2)

    data_dir = add_account_with_purchase(1)
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            streams.stream_monthly_cashflow,
            spark,
            data_dir,
            kept,
            TriggerConfig("1 second"),
        )
        try:
            await_batches(1)
            add_account_with_purchase(2)
            await_batches(2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_dict(job.result(), "household_id", "real_spend_amount") == {
        1: 1000,
        2: 1000,
    }


def test_deduplication_ranks_stored_rows_by_original_values(spark, warehouse):
    ledger = stores.IncrementalLedger(warehouse, "ledger")
    # The original "expense" sorts before "fee"; the reclassified "income" would sort after it.
    ledger.absorb(make_silver(spark, txn("a", direction="inflow")))
    ledger.absorb(
        make_silver(spark, txn("a", direction="inflow", transaction_kind="fee"))
    )
    assert collect_rows(ledger.read(), "transaction_kind") == [("income",)]


def test_superseded_rows_are_retracted_without_precision_loss(spark, warehouse):
    accounts = make_input_df(
        spark, "source_accounts", [account("card_1", 1), account("card_2", 2)]
    )
    cashflow = stores.IncrementalCashflow(warehouse, "cashflow")
    initial_rows = [
        txn("a", amount=0.1),
        txn("b", amount=1e15 / 3),
        txn("c", txn_date="2025-12-01"),
    ]
    cashflow.follow(accounts)
    cashflow.absorb(make_silver(spark, *initial_rows), "first")
    before_df = cashflow.table.read()
    overrides = {
        "run_id": "run_2",
        "source_name": "card_2",
        "txn_date": "2025-11-01",
        "amount": 2.0,
    }
    corrections = [txn("b", **overrides), txn("c", direction="inflow", **overrides)]
    cashflow.absorb(make_silver(spark, *corrections))
    assert collect_rows(cashflow.read()) == [
        (1, "2025-10", 0, 0.1, -0.1, 1),
        (2, "2025-11", 2, 2, 0, 2),
    ]
    restatements = collect_dict(
        find_restatements(before_df, cashflow.table.read()), "year_month", "action"
    )
    assert restatements == {
        "2025-10": "update",
        "2025-11": "insert",
        "2025-12": "delete",
    }


def test_review_queue_handles_out_of_order_transactions_and_decisions(spark, warehouse):
    queue = stores.IncrementalReviewQueue(warehouse, "queue")
    batches = [
        ([flagged_txn("b"), txn("c")], [decision(1, "a", "fee")], {"b": None}),
        ([flagged_txn("a")], [decision(2, "c", "unknown", day=5)], {"b": None, "c": 2}),
        ([txn("b", run_id="run_2")], [decision(3, "c", "fee", day=4)], {"c": 2}),
        ([], [decision(4, "c", "fee", day=5), decision(5, " a ", "unknown")], {"a": 5}),
    ]
    for step, (rows, decisions, expected_open) in enumerate(batches):
        decisions_df = make_input_df(spark, "review_decisions", decisions)
        queue.absorb(make_silver(spark, *rows), decisions_df, f"step-{step}")
        assert collect_dict(queue.read(), DEDUP_KEY, "decision_id") == expected_open
