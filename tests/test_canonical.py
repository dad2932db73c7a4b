"""Tests for the canonical stages, using synthetic rows and hand-computed expected results."""

from datetime import date
from hashlib import sha256

from pyspark.sql.functions import rand

from hearthbook.operators import canonical, explanations
from hearthbook.plans.books import PipelineContext
from hearthbook.vocabulary import DEDUP_KEY
from tests.builders import bank_txn, make_ledger, make_silver, txn
from tests.compare import assert_same_rows, collect_dict, collect_rows


def assert_classified_as(spark, cases: list[tuple[dict, tuple]], *columns: str) -> None:
    """Assert that classifying each case's Silver row gives its expected values in `columns`."""
    rows = [row | {"txn_id": f"{i:03d}"} for i, (row, _) in enumerate(cases)]
    classified_df = canonical.classify(
        canonical.build_deduped(make_silver(spark, *rows))
    )
    actual = [row[1:] for row in collect_rows(classified_df, DEDUP_KEY, *columns)]
    assert actual == [expected for _, expected in cases]


def test_parses_only_documented_date_formats(spark):
    valid_dates = {
        "2025-09-01": date(2025, 9, 1),
        "2025-9-1": date(2025, 9, 1),
        "\t2025-10-05 ": date(2025, 10, 5),
        "2025-10-05T23:59:59+09:00": date(2025, 10, 5),
        "2025-10-05 anything": date(2025, 10, 5),
        "2025-11": date(2025, 11, 1),
        "2026": date(2026, 1, 1),
        "2028-02-29": date(2028, 2, 29),
    }
    invalid_dates = [None, "", "2025/10/05", "20251005", "2026-02-29", "+2026-01-01"]
    dropped_dates = ["2025-08-31", "2025", *invalid_dates]
    silver_df = make_silver(
        spark, *(txn(text, txn_date=text) for text in [*valid_dates, *dropped_dates])
    )
    assert collect_dict(canonical.typed(silver_df), "txn_id", "txn_date") == valid_dates


def test_direction_determines_amount_sign(spark):
    silver_df = make_silver(
        spark,
        txn("in", direction="INFLOW", amount=-5.0),
        txn("out", direction="Outflow", amount=5.0),
        txn("padded", direction="inflow ", amount=-5.0),
        txn("none", direction=None, amount=5.0),
        txn("no amount", amount=None),
    )
    signed_amounts = collect_dict(canonical.typed(silver_df), "txn_id", "amount_signed")
    assert signed_amounts == {
        "in": 5,
        "out": -5,
        "padded": -5,
        "none": 5,
        "no amount": None,
    }


def test_dedup_key_is_trimmed_id_or_hash_of_business_fields(spark):
    def compute_hash_key(amount: str) -> str:
        return sha256(
            f"card_1||2025-10-01||{amount}||shop||||expense".encode()
        ).hexdigest()

    amounts = {
        -1200.0: "-1200.0",
        80.5: "80.5",
        1.25e7: "1.25E7",
        0.0001: "1.0E-4",
        None: "",
    }
    blank_id_rows = [
        txn("  ", txn_date="2025-10-1", amount=amount) for amount in amounts
    ]
    ledger_df = make_ledger(
        spark, txn(" a "), txn("A"), txn("\t"), txn("　"), *blank_id_rows
    )
    expected = ["a", "A", "\t", "　", *map(compute_hash_key, amounts.values())]
    assert collect_rows(ledger_df, DEDUP_KEY) == sorted((key,) for key in expected)


def test_deduplication_keeps_highest_precedence_row(spark):
    precedence_cases = {
        "run ids compare as text": ({"run_id": "9"}, {"run_id": "10"}),
        "a null run loses": ({"run_id": ""}, {"run_id": None}),
        "the later date": ({"txn_date": "2025-10-11"}, {"txn_date": "2025-10-2"}),
        "the window comes first": ({}, {"run_id": "run_2", "txn_date": "2025-08-31"}),
        "nulls sort last": ({"owner_scope": "zzz"}, {"owner_scope": None}),
        "false before true": (
            {"needs_review_flag": False},
            {"needs_review_flag": True},
        ),
        "by code point": ({"merchant_raw": "～"}, {"merchant_raw": "😀"}),
    }
    rows = [
        txn(case, amount=amount, **columns)
        for case, (retained, dropped) in precedence_cases.items()
        for amount, columns in [(1.0, dropped), (2.0, retained)]
    ]
    retained_amounts = collect_dict(make_ledger(spark, *rows), DEDUP_KEY, "amount_raw")
    assert retained_amounts == dict.fromkeys(precedence_cases, 2.0)


def test_inflows_are_classified_by_first_matching_rule(spark):
    def make_inflow(description: str, **columns) -> dict:
        return bank_txn(
            description_raw=description, **{"direction": "inflow"} | columns
        )

    p2p_review = (True, "person_to_person_transfer")
    cases = [
        (
            make_inflow("給料振込", transaction_kind="refund"),
            ("income", False, False, None),
        ),
        (
            make_inflow("振込　ｶ)ﾏｸﾆｶ", transaction_kind=None),
            ("income", False, False, None),
        ),
        (make_inflow("ﾗｸﾃﾝｼﾖｳｹﾝ"), ("investment", False, False, None)),
        (make_inflow("利子 楽天証券"), ("income", False, False, None)),
        (make_inflow("ことら送金"), ("internal_transfer", False, *p2p_review)),
        (make_inflow("CT 給料振込"), ("income", False, *p2p_review)),
        (
            make_inflow("振込 CT タロウ", needs_review_flag=True),
            ("income", False, False, None),
        ),
        (
            make_inflow("x\nCT タロウ", transaction_kind="fee"),
            ("fee", False, False, None),
        ),
        (make_inflow("楽天証券", source_type="card"), ("income", False, False, None)),
        (make_inflow("楽天証券", direction="inflow "), ("expense", True, False, None)),
    ]
    columns = (
        "transaction_kind",
        "is_spend_target",
        "needs_review_flag",
        "review_reason",
    )
    assert_classified_as(spark, cases, *columns)


def test_spend_and_review_flags(spark):
    low_confidence = {"needs_review_flag": True, "review_reason": "rule_not_confident"}
    cases = [
        (txn(is_spend_target=None, needs_review_flag=None), (True, False, None)),
        (txn(is_spend_target=False), (False, False, None)),
        (txn(transaction_kind="fee"), (False, False, None)),
        (txn(transaction_kind="Expense"), (False, False, None)),
        (txn(**low_confidence), (True, False, "rule_not_confident")),
        (
            txn(transaction_kind="unknown", **low_confidence),
            (False, True, "rule_not_confident"),
        ),
        (txn(needs_review_flag=True), (True, True, None)),
    ]
    assert_classified_as(
        spark, cases, "is_spend_target", "needs_review_flag", "review_reason"
    )


def test_every_category_rule(spark):
    cases = [
        (txn(transaction_kind="fee", merchant_raw="AEON"), (0, "その他", None)),
        (
            txn(category_lv1="未分類", category_lv2="x", merchant_raw="AEON"),
            (1, "未分類", "x"),
        ),
        (
            txn(category_lv1="その他", merchant_raw="AEON 薬局"),
            (2, "食費", "カード利用"),
        ),
        (txn(category_lv1="", description_raw="バスタオル"), (3, "交通", "カード利用")),
        (txn(merchant_raw="SoftBank"), (4, "固定費", "カード利用")),
        (txn(merchant_raw=None, description_raw="歯科"), (5, "健康", "カード利用")),
        (txn(source_type="CARD", owner_scope="family"), (6, "家族", "カード利用")),
        (
            txn(merchant_raw="aeon 電車", description_raw="NEXCO"),
            (7, "生活", "カード利用"),
        ),
        (bank_txn(owner_scope="family", category_lv2=""), (8, "生活", "口座支出")),
        (txn(source_type=None), (9, "生活", "一般支出")),
        # Category rules use the original transaction kind, even if it is reclassified as income.
        (
            bank_txn(direction="inflow", description_raw="家賃"),
            (4, "固定費", "口座支出"),
        ),
    ]
    assert_classified_as(spark, cases, "rule_no", "category_lv1", "category_lv2")


def test_spend_bridge_preserves_duplicate_amount_precision_with_large_expense(spark):
    silver_df = make_silver(
        spark, txn("huge", amount=1e15), *[txn("small", amount=0.1)] * 2
    )
    bridge_df = explanations.build_spend_bridge(
        silver_df, canonical.build_deduped(silver_df)
    )
    assert collect_dict(bridge_df, "bucket", "amount")["duplicate"] == 0.1


def test_ledger_is_invariant_to_input_order_and_duplicates(spark, messy_dir):
    ctx = PipelineContext(spark, messy_dir)
    shuffled_df = (
        ctx.silver.union(ctx.silver).repartition(5).sortWithinPartitions(rand(3))
    )
    assert_same_rows(
        canonical.build_ledger(shuffled_df).collect(), ctx.ledger.collect()
    )
