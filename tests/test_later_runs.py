"""Rerunning a job after its inputs change gives the same output as a fresh run on those inputs."""

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq

from hearthbook.plans.incremental import queries as incremental
from hearthbook.plans.review.queries import (
    REVIEWED_LEDGER,
    INVALID_DECISIONS_TABLE,
    review_decisions_merge,
)
from hearthbook.plans.statements import queries as statements
from hearthbook.plans.statements.bronze import LineStore
from hearthbook.vocabulary import DEDUP_KEY
from tests.builders import (
    account,
    bank_txn,
    decision,
    flagged_txn,
    make_input_df,
    ingest_run,
    make_statement_lines,
    txn,
    upload,
    write_tables,
)
from tests.compare import collect_rows

CLOSED_RUN = ingest_run("run_1", datetime(2026, 3, 31, 23))


def truncate_first_file(data_dir: str, table: str) -> None:
    """Remove all rows from the table's first Parquet file, preserving its schema."""
    path = Path(data_dir, f"{table}.parquet", "part-000.parquet")
    pq.write_table(pq.read_table(path)[:0], path)


def test_merges_late_rows_of_closed_load_reading_only_new_files(spark, tmp_path, kept):
    runs = [CLOSED_RUN, ingest_run("run_2", datetime(2026, 4, 1))]
    rows = [txn("a"), txn("c", run_id="run_2")]
    data_dir = write_tables(tmp_path, ingest_runs=runs, silver_transactions=rows)
    incremental.canonical_incremental_upsert(spark, data_dir, kept)
    write_tables(tmp_path, silver_transactions=[txn("b"), txn("c")])
    original_split = incremental.loads.split_by_run_start
    with patch.object(
        incremental.loads, "split_by_run_start", wraps=original_split
    ) as split_spy:
        merged_df = incremental.canonical_incremental_upsert(spark, data_dir, kept)
    assert collect_rows(
        merged_df, DEDUP_KEY, "run_id", "first_load", "winning_load"
    ) == [
        ("a", "run_1", 2, 2),
        ("b", "run_1", 2, 2),
        ("c", "run_2", 2, 3),
    ]
    (call,) = split_spy.call_args_list
    assert [Path(file).name for file in call.args[0].inputFiles()] == [
        "part-001.parquet"
    ]


def test_cashflow_reflects_late_or_deleted_rows_and_late_or_reassigned_accounts(
    spark, tmp_path, kept
):
    data_dir = write_tables(
        tmp_path,
        ingest_runs=[CLOSED_RUN],
        source_accounts=[account("card_2", 2)],
        silver_transactions=[txn("a"), txn("m", source_name="card_2", amount=7.0)],
    )
    assert (
        collect_rows(incremental.gold_incremental_refresh(spark, data_dir, kept)) == []
    )
    truncate_first_file(data_dir, "source_accounts")
    write_tables(
        tmp_path,
        source_accounts=[account("card_1", 1), account("card_2", 3)],
        silver_transactions=[
            txn("a", run_id="run_2", txn_date="2025-11-01"),
            txn("b", amount=30.0),
        ],
    )
    assert collect_rows(
        incremental.gold_incremental_refresh(spark, data_dir, kept)
    ) == [
        (1, "2025-10", "update", 0, 1030, 0, 30),
        (1, "2025-11", "insert", None, None, 0, 1000),
    ]
    assert collect_rows(kept.warehouse.read(incremental.CASHFLOW_TABLE)) == [
        (1, "2025-10", 0, 30, 1),
        (1, "2025-11", 0, 1000, 1),
        (3, "2025-10", 0, 7, 1),
    ]

    truncate_first_file(data_dir, "silver_transactions")
    report = incremental.gold_incremental_refresh(spark, data_dir, kept)
    assert collect_rows(report) == [(1, "2025-11", "insert", None, None, 0, 1000)]
    stored_df = kept.warehouse.read(incremental.CASHFLOW_TABLE)
    assert collect_rows(stored_df) == [
        (1, "2025-10", 0, 30, 1),
        (1, "2025-11", 0, 1000, 1),
    ]


def test_statement_merge_handles_late_file_metadata_and_late_or_deleted_silver_rows(
    spark, tmp_path, kept
):
    lines = make_statement_lines(1, "2026/1/5,1000,,known,1")
    data_dir = write_tables(
        tmp_path, statement_lines=lines, silver_transactions=[txn("first")]
    )
    statements.statement_merge_into_silver(spark, data_dir, kept)
    assert collect_rows(kept.warehouse.read(LineStore.QUARANTINE), "reason") == [
        ("unknown_layout",)
    ]

    matching_txn = bank_txn("second", txn_date="2026-01-05", description_raw="known")
    write_tables(
        tmp_path, statement_files=[upload(1)], silver_transactions=[matching_txn]
    )
    assert collect_rows(
        statements.statement_merge_into_silver(spark, data_dir, kept)
    ) == [(1, 1, 0, 0, 0)]
    assert kept.warehouse.read(LineStore.QUARANTINE).isEmpty()
    assert kept.warehouse.read(statements.MERGED_SILVER).count() == 2

    truncate_first_file(data_dir, "silver_transactions")
    statements.statement_merge_into_silver(spark, data_dir, kept)
    assert collect_rows(kept.warehouse.read(statements.MERGED_SILVER), "txn_id") == [
        ("second",)
    ]
    assert len(LineStore(kept.warehouse).table.versions) == 2


def test_bronze_partition_count_stays_bounded_across_batches(spark, warehouse):
    bronze = LineStore(warehouse)
    files = make_input_df(spark, "statement_files", map(upload, range(6)))
    bronze.table.max_changes = 2
    for file_id in range(6):
        bronze.load(
            make_input_df(
                spark,
                "statement_lines",
                make_statement_lines(file_id, "2026/1/5,1,,x,1"),
            ),
            files,
        )
        assert len(bronze.table.live_versions) <= 3
    assert collect_rows(bronze.accepted(), "file_id") == [
        (file_id,) for file_id in range(6)
    ]


def test_silver_deletes_propagate_to_reviewed_ledger(spark, tmp_path, kept):
    write_tables(tmp_path, silver_transactions=[txn("a")])
    write_tables(tmp_path, review_decisions=[decision(1, "a", "fee")])
    data_dir = write_tables(tmp_path, silver_transactions=[txn("b")])
    assert collect_rows(review_decisions_merge(spark, data_dir, kept), DEDUP_KEY) == [
        ("a",)
    ]
    truncate_first_file(data_dir, "silver_transactions")
    assert collect_rows(review_decisions_merge(spark, data_dir, kept)) == []
    assert collect_rows(kept.warehouse.read(REVIEWED_LEDGER), DEDUP_KEY) == [("b",)]
    assert collect_rows(kept.warehouse.read(INVALID_DECISIONS_TABLE), "reason") == [
        ("unknown_transaction",)
    ]


def test_failed_run_retraction_is_idempotent_and_restores_superseded_rows(
    spark, tmp_path, kept
):
    failed_run_fields = {"run_id": "run_2", "txn_date": "2025-11-02"}
    data_dir = write_tables(
        tmp_path,
        ingest_runs=[ingest_run("run_2", datetime(2026, 1, 1), "failed")],
        silver_transactions=[
            txn("kept", amount=1.0),
            txn("displaced", direction="inflow", amount=20.0),
            txn("displaced", **failed_run_fields),
            txn("only", amount=None, **failed_run_fields),
        ],
    )
    for _ in range(2):
        assert collect_rows(
            incremental.failed_run_retraction(spark, data_dir, kept)
        ) == [
            ("displaced", "restored", "run_2", "2025-11", "expense", 1000)
            + ("run_1", "2025-10", "income", 0),
            (
                "only",
                "removed",
                "run_2",
                "2025-11",
                "expense",
                0,
                None,
                None,
                None,
                None,
            ),
        ]
        cashflow = kept.warehouse.read(incremental.RETRACTED_CASHFLOW)
        assert collect_rows(cashflow) == [("2025-10", 20, 1, 19)]


def test_duplicate_uploads_count_once_and_decision_clears_review_queue(
    spark, tmp_path, kept
):
    january = {"txn_date": "2026-01-05"}
    line = "2026/1/5,30,,bread,1"
    data_dir = write_tables(
        tmp_path,
        source_accounts=[account("bank_1", owner_scope="family")],
        silver_transactions=[
            flagged_txn("a", **january),
            flagged_txn("b", amount=5.0, **january),
        ],
        statement_files=[upload(1), upload(2)],
        statement_lines=make_statement_lines(1, line) + make_statement_lines(2, line),
        review_decisions=[decision(1, "b", "expense", decided_category="未分類")],
    )
    published_df = statements.uploads_to_published_gold(spark, data_dir, kept)
    assert collect_rows(published_df) == [
        ("2026-01", 0, 1035, -1035, 30, 5, 3, 1, 1, 1, 0)
    ]

    late_txn = bank_txn("c", amount=30.0, description_raw="bread", **january)
    write_tables(tmp_path, silver_transactions=[late_txn])
    write_tables(tmp_path, review_decisions=[decision(2, "a", "fee")])
    published_df = statements.uploads_to_published_gold(spark, data_dir, kept)
    # One check fails because the review queue is empty.
    assert collect_rows(published_df) == [("2026-01", 0, 35, -35, 0, 5, 3, 0, 0, 2, 1)]
    assert kept.warehouse.read("review_queue_detail").isEmpty()
