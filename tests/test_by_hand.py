"""Check reports against hand-computed results on synthetic rows with ties, nulls and boundaries."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime

import pytest

from hearthbook import catalogue
from tests.builders import (
    account,
    bank_txn,
    decision,
    flagged_txn,
    ingest_run,
    make_statement_lines,
    txn,
    upload,
    write_tables,
)
from tests.compare import assert_same_rows

OCT, NOV, DEC = "2025-10", "2025-11", "2025-12"
OCT_10 = date(2025, 10, 10)
INFLOW = "expense_inflow_anomaly"
MARKED = "excluded_kind_marked_spend"
ACCOUNTS = [account("card_1"), account("bank_1")]


def expense_txn(key: str, day: str, amount: float | None, **columns) -> dict:
    return txn(key, txn_date=day, amount=amount, **columns)


def refund(key: str, day: str, amount: float, **columns) -> dict:
    return expense_txn(
        key, day, amount, transaction_kind="refund", direction="inflow", **columns
    )


def rule(
    rule_id: int, priority: int, keyword: str, field: str, category: str, enabled=True
) -> dict:
    fields = {
        "rule_id": rule_id,
        "priority": priority,
        "keyword": keyword,
        "match_field": field,
    }
    return {**fields, "category_lv1": category, "enabled": enabled}


DEFECTS = {
    "silver_transactions": [
        txn("inflow", direction="Inflow", amount=-7.0),
        txn("inflow", direction="Inflow", amount=-7.0),
        txn("fee", transaction_kind="fee", amount=None),
        txn("food", merchant_raw="西友", amount=30.0, needs_review_flag=True),
        txn("vague", category_lv1="未分類", amount=30.0, needs_review_flag=True)
        | {"review_reason": "rule_not_confident"},
        txn("blank", transaction_kind=None, direction=None, amount=-2.0),
        txn("old", txn_date="2025-08-31"),
        txn("undated", txn_date="2024/01/01"),
    ]
}
DEFECT_REPORTS = {
    "canonical_qa": [
        ("blank", OCT, "card_1", None, 2, None, None),
        ("fee", OCT, "card_1", "fee", None, MARKED, None),
        ("food", OCT, "card_1", "expense", 30, None, None),
        ("inflow", OCT, "card_1", "income", 7, INFLOW, None),
        ("vague", OCT, "card_1", "expense", 30, None, None),
    ],
    "qa_issue_counts": [
        ("typed", INFLOW, OCT, 2, 14),
        ("typed", MARKED, OCT, 1, 0),
        ("deduped", INFLOW, OCT, 1, 7),
        ("deduped", MARKED, OCT, 1, 0),
        ("reclassified", INFLOW, OCT, 0, 0),
        ("reclassified", MARKED, OCT, 0, 0),
    ],
    "qa_issue_counts_before": [("card_1", INFLOW, 1, 7), ("card_1", MARKED, 1, 0)],
    "category_rule_hits": [
        *[(0, 2, 2, 2), (1, 1, 30, 0), (2, 1, 30, 1), (7, 1, 7, 1)],
        *((rule_no, 0, 0, 0) for rule_no in (3, 4, 5, 6, 8, 9)),
    ],
    "income_by_origin": [(OCT, "mislabelled", "card", 1, 7, 1)],
    "val_scope_range": [(OCT, OCT, 1, "2025-08", OCT)],
    "val_spend_exclusion": [
        ("fee", 1, 0, 0, 1),
        *(
            (kind, 0, 0, 0, 0)
            for kind in ("internal_transfer", "card_payment", "investment")
        ),
        *((kind, 0, 0, 0, 0) for kind in ("emoney_transfer", "refund")),
    ],
    "val_other_share": [(OCT, 60, 0, 0, 0.5, 0.5)],
    "val_review_distribution": [
        (OCT, "unspecified", 1, 1, 1),
        (OCT, "rule_not_confident", 0, 1, 2),
    ],
    "transaction_kind_distribution": [
        (OCT, "income", "inflow", 1, 7, 7),
        (OCT, "fee", "outflow", 1, 0, 0),
        (OCT, "expense", "outflow", 2, 60, -60),
        (OCT, "missing", "missing", 1, 2, -2),
    ],
    "duplicates_before_after": [
        ("before", 1, 4, 4),
        ("before", 2, 1, 2),
        ("after", 1, 5, 5),
    ],
    "top_category_by_month": [(OCT, "未分類", 30, 0.5)],
}

# Compared as strings, run ID "9" is greater than "10", even though run 10 started later.
RUNS = {
    "ingest_runs": [
        ingest_run("9", datetime(2025, 11, 10, 23)),
        ingest_run("10", datetime(2025, 11, 11, 1)),
        ingest_run("95", datetime(2025, 11, 12)),
        ingest_run("idle", datetime(2025, 11, 13)),
    ],
    "silver_transactions": [
        txn("a", run_id="9", amount=100.0),
        txn(" a", run_id="10", amount=-130.0, direction="Outflow"),
        txn("b", run_id="10", amount=5.0),
        txn("b", run_id="95", amount=None, source_name="card_2", txn_date="2025-11-01"),
        txn("c", run_id=None),
    ],
}
RUN_REPORTS = {
    "duplicate_conflicts": [
        ("a", "amount_raw,direction", 2, 2, 30, "9"),
        ("b", "amount_raw,source_name,txn_date", 2, 2, 0, "95"),
    ],
    "unstable_txn_ids": [("b", 2, 2, 2, "shared", OCT_10, date(2025, 11, 1))],
    "late_arrivals_by_run": [
        ("9", 1, 1, 0, 31),
        ("10", 2, 1, 1, 32),
        ("95", 1, 0, 0, None),
        ("idle", 0, 0, 0, None),
    ],
    "run_order_audit": [("a", "card_1", OCT_10, "9", "10", 1)],
    "cashflow_restatements": [
        *[("9", OCT, 0, 100, 100), ("10", OCT, 0, 105, 5)],
        *[("95", OCT, 0, 100, -5), ("95", NOV, 0, 0, 0)],
        *[("idle", OCT, 0, 100, 0), ("idle", NOV, 0, 0, 0)],
    ],
}

IDS = {
    "silver_transactions": [
        *[expense_txn("0", "2025-10-01", 1.0), expense_txn("0", "2025-11-01", 2.0)],
        *[expense_txn("0", "2025-12-01", 3.0), expense_txn("0", "2025-12-02", 4.0)],
        *[
            expense_txn("real", "2025-10-01", 8.0),
            expense_txn("real", "2025-10-02", 10.0, run_id="run_2"),
        ],
        *[
            expense_txn("again", "2025-10-02", 10.0),
            expense_txn("twin", "2025-10-02", 10.0),
        ],
        bank_txn("debit", description_raw="カード引落", amount=10.0),
    ]
}
ID_REPORTS = {
    "lost_transactions": [
        ("0", "card_1", date(2025, 9 + i, 1), i, "shop", None, "expense", "run_1")
        for i in (1, 2, 3)
    ],
    "surviving_duplicate_spend": [(OCT, 1, 10, 0.25), (DEC, 0, 0, 0)],
    "suspect_spend": [(OCT, "card_payment", 1, 10, 0.25)],
}

TRENDS = {
    "source_accounts": [
        account("card_1", opened_on=date(2025, 10, 31), closed_on=date(2026, 1, 1))
    ],
    "silver_transactions": [
        expense_txn(
            "pay", "2025-10-01", 100.0, transaction_kind="income", direction="inflow"
        ),
        expense_txn("a", "2025-10-05", 10.0, merchant_raw="b"),
        expense_txn("b", "2025-10-31", 10.0, merchant_raw="B"),
        expense_txn(
            "c", "2025-11-30", 50.0, merchant_raw=None, data_completeness_status=None
        ),
        expense_txn("d", "2026-01-02", None),
        expense_txn("unlisted", "2025-10-05", 999.0, source_name="card_9"),
    ],
}
TREND_REPORTS = {
    "household_savings_trend": [
        (1, OCT, 80, 20, 80, 0.8, None, 20),
        (1, NOV, -50, 50, 30, None, 30, 35),
        (1, "2026-01", 0, 0, 30, None, None, 25),
    ],
    "month_to_date_spend": [
        (1, date(2025, 10, 5), 10, 10, 0),
        (1, date(2025, 10, 31), 10, 20, 0),
        (1, date(2025, 11, 30), 50, 50, 10),
        (1, date(2026, 1, 2), 0, 0, 0),
    ],
    "household_top_payees": [
        (1, OCT, 1, "B", 10, 1, 0.5),
        (1, OCT, 2, "b", 10, 1, 0.5),
        (1, NOV, 1, "unknown", 50, 1, 1),
        (1, "2026-01", 1, "shop", 0, 1, 0),
    ],
    "source_month_gaps": [
        ("card_1", OCT, 1, 3, date(2025, 10, 31), "complete"),
        ("card_1", NOV, 1, 1, date(2025, 11, 30), "incomplete"),
        ("card_1", DEC, 1, 0, None, "missing"),
        ("card_1", "2026-01", 1, 1, date(2026, 1, 2), "complete"),
    ],
}

SPEND_PATTERNS = {
    "source_accounts": ACCOUNTS,
    "silver_transactions": [
        *[expense_txn("1", "2025-09-01", 10.0), expense_txn("2", "2025-10-01", 11.0)],
        *[expense_txn("3", "2025-11-01", 12.0), expense_txn("4", "2025-12-01", 15.0)],
        *[expense_txn("6", "2026-01-01", 20.0), expense_txn("5", "2026-01-02", 20.0)],
    ],
}
SPEND_PATTERN_REPORTS = {
    "unusual_spend_months": [(1, "2026-01", 40, 12, 2, 14, "5", 20)],
    "recurring_charges": [("card_1", "shop", "2025-09", DEC, 4, 12, 15, "生活")],
}

REFUNDS = {
    "source_accounts": ACCOUNTS,
    "silver_transactions": [
        *[
            expense_txn("p1", "2025-10-01", 1000.0),
            expense_txn("p2", "2025-11-01", 1000.0),
        ],
        *[refund("r1", "2025-11-01", 1000.0), refund("r2", "2025-11-05", 1000.0)],
        *[expense_txn("p4", "2025-10-01", 3.0), expense_txn("p3", "2025-10-01", 3.0)],
        *[refund("in time", "2025-12-30", 3.0), refund("too late", "2025-12-31", 3.0)],
    ],
}
REFUND_REPORTS = {
    "refund_purchase_match": [
        ("r1", "card_1", date(2025, 11, 1), 1000, "p2", NOV, 0),
        ("r2", "card_1", date(2025, 11, 5), 1000, "p2", NOV, 4),
        ("in time", "card_1", date(2025, 12, 30), 3, "p3", OCT, 90),
        ("too late", "card_1", date(2025, 12, 31), 3, None, None, None),
    ],
    "refund_adjusted_spend": [(1, OCT, 1006, 2, 1003, 3), (1, NOV, 1000, 1, 1000, 0)],
}

BILLING_FIELDS = {"funding_account": "bank_1", "payment_due_date": "2025-10-10"}
BILLS = {
    "silver_transactions": [
        txn("buy", amount=700.0, **BILLING_FIELDS),
        refund("return", "2025-10-01", 200.0, **BILLING_FIELDS),
        txn("other bank", **BILLING_FIELDS | {"funding_account": "bank_2"}),
        bank_txn("debit", amount=500.5, transaction_kind="card_payment"),
        bank_txn(
            "stray", amount=None, transaction_kind="card_payment", txn_date="2025-10-11"
        ),
    ]
}
BILL_REPORTS = {
    "card_settlement_reconciliation": [
        ("bank_1", OCT_10, 2, 500, 1, 500.5, "matched"),
        ("bank_2", OCT_10, 1, 1000, 0, 0, "no_debit"),
        ("bank_1", date(2025, 10, 11), 0, 0, 1, 0, "no_usage"),
    ]
}

REVIEWS = {
    "source_accounts": ACCOUNTS,
    "silver_transactions": [
        flagged_txn("a", merchant_raw="a.c shop", amount=1.0),
        flagged_txn("b", merchant_raw="abc", description_raw="shop", amount=20.0),
        txn("placed", merchant_raw="西友 shop", amount=300.0),
    ],
    "review_decisions": [decision(1, "a", "fee"), decision(2, "a", "income")],
    "proposed_rules": [
        rule(3, 1, "shop", "both", "生活"),
        rule(2, 1, "a.c", "merchant", "娯楽"),
        rule(1, 0, "shop", "both", "車", enabled=None),
        rule(4, 0, "", "both", "車"),
    ],
}
REVIEW_REPORTS = {
    "proposed_rules_impact": [
        (1, 0, 0, 0, 0),
        (2, 1, 1, 1, 1),
        (3, 2, 1, 20, 0),
        (4, 0, 0, 0, 0),
    ],
    "proposed_category_shift": [(OCT, "生活", "娯楽", 1, 1)],
    "reviewed_monthly_cashflow": [(1, OCT, 0, 321, 1, 320, 1, 1, 20)],
}

FIRST_HALF = ["2026/1/2,10,,a,", "2026/1/15,5,,b,85"]
STATEMENTS = {
    "statement_files": [
        upload(1, day=2),
        upload(2, day=1),
        upload(3),
        upload(4),
        upload(5),
    ],
    "statement_lines": [
        *make_statement_lines(1, *FIRST_HALF) * 2,
        *make_statement_lines(2, *FIRST_HALF),
        *make_statement_lines(
            3, "2026/1/16,5,,c,80", "cut off", "2026/1/20,,1,d,78", "2026/1/31,8,,e,"
        ),
        *make_statement_lines(4, "2026/2/1,6,,f,60"),
    ],
    "silver_transactions": [
        bank_txn("backed", txn_date="2026-01-02", amount=10.0, description_raw="a"),
        bank_txn("unbacked", txn_date="2026-01-15"),
        bank_txn("not covered", txn_date="2026-01-01"),
    ],
}
STATEMENT_REPORTS = {
    "statement_reuploads": [
        *[(1, 2, True, 2, 3), (2, 2, False, 2, 3)],
        *[(3, 3, False, 1, 5), (4, 4, False, 1, 2), (5, 5, False, 1, 0)],
    ],
    "statement_balance_breaks": [(3, 4, "bank_1", date(2026, 1, 20), 2, 78, 81, -3)],
    "statement_month_balances": [
        ("bank_1", "2026-01", 3, 100, 70, None),
        ("bank_1", "2026-02", 1, 66, 60, -4),
    ],
    "unbacked_transactions": [
        ("unbacked", "bank_1", date(2026, 1, 15), 1000, None, None, "expense")
    ],
}

CASES = [
    (DEFECTS, DEFECT_REPORTS),
    (RUNS, RUN_REPORTS),
    (IDS, ID_REPORTS),
    (TRENDS, TREND_REPORTS),
    (SPEND_PATTERNS, SPEND_PATTERN_REPORTS),
    (REFUNDS, REFUND_REPORTS),
    (BILLS, BILL_REPORTS),
    (REVIEWS, REVIEW_REPORTS),
    (STATEMENTS, STATEMENT_REPORTS),
]
EXPECTED = {name: rows for _, reports in CASES for name, rows in reports.items()}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield a future per report. Reports run concurrently because each alone leaves cores idle."""

    def run_report(name: str, data_dir: str) -> list:
        return catalogue.queries()[name](spark, data_dir).collect()

    pool, futures = ThreadPoolExecutor(4), {}
    for tables, reports in CASES:
        data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), **tables)
        futures |= {name: pool.submit(run_report, name, data_dir) for name in reports}
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
