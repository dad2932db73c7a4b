"""Tests for merging review decisions into the stored ledger and quarantining undated rows."""

from hearthbook.plans.canonical.queries import QUARANTINE_TABLE, scope_rejects
from hearthbook.plans.review.queries import (
    REVIEWED_LEDGER,
    INVALID_DECISIONS_TABLE,
    review_decisions_merge,
)
from hearthbook.vocabulary import DEDUP_KEY
from tests.builders import decision, flagged_txn, txn, write_tables
from tests.compare import collect_dict, collect_rows

OUTPUT_COLUMNS = (
    DEDUP_KEY,
    "amount_abs",
    "transaction_kind",
    "category_lv1",
    "needs_review_flag",
    "decision_id",
)


def test_merges_decisions_and_updated_transactions_into_ledger(spark, tmp_path, kept):
    data_dir = write_tables(
        tmp_path,
        silver_transactions=[flagged_txn("a"), flagged_txn("b"), flagged_txn("c")],
        review_decisions=[
            decision(1, "a", "fee", decided_category="交際"),
            decision(2, "b", "refund", decided_category="交際"),
            decision(3, "d", "unknown"),
        ],
    )
    review_decisions_merge(spark, data_dir, kept)
    write_tables(
        tmp_path,
        silver_transactions=[flagged_txn("a", run_id="run_2", amount=5.0), txn("d")],
        review_decisions=[decision(4, "b", "expense", day=2)],
    )
    review_decisions_merge(spark, data_dir, kept)
    assert collect_rows(kept.warehouse.read(REVIEWED_LEDGER), *OUTPUT_COLUMNS) == [
        ("a", 5, "fee", "交際", False, 1),
        ("b", 1000, "expense", "生活", False, 4),
        ("c", 1000, "expense", "生活", True, None),
        ("d", 1000, "unknown", "生活", True, 3),
    ]
    assert kept.warehouse.read(INVALID_DECISIONS_TABLE).isEmpty()


def test_invalid_decisions_are_quarantined_without_duplicates(spark, tmp_path, kept):
    decisions = [
        decision(1, " a ", "fee"),
        decision(2, "a", "Fee"),
        decision(3, None, None),
        decision(4, None, "fee"),
        decision(5, "A", "fee"),
    ]
    data_dir = write_tables(
        tmp_path, silver_transactions=[txn("a")], review_decisions=decisions * 2
    )
    review_decisions_merge(spark, data_dir, kept)
    assert collect_dict(
        kept.warehouse.read(INVALID_DECISIONS_TABLE), "decision_id", "reason"
    ) == {
        2: "invalid_kind",
        3: "invalid_kind",
        4: "missing_id",
        5: "unknown_transaction",
    }


def test_only_rows_with_missing_or_unparseable_dates_are_quarantined(
    spark, tmp_path, kept
):
    dates = {"none": None, "blank": "", "old": "2025-01-01", "fine": "2025-10-01"}
    rows = [txn(name, txn_date=text) for name, text in dates.items()]
    scope_rejects(spark, write_tables(tmp_path, silver_transactions=rows), kept)
    quarantined = collect_dict(
        kept.warehouse.read(QUARANTINE_TABLE), "txn_id", "reason"
    )
    assert quarantined == {"none": "missing_date", "blank": "unreadable_date"}
