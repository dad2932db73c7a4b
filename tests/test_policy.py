"""Tests for overriding policy rules and thresholds."""

from datetime import date
from pathlib import Path

import pytest

from hearthbook.operators import canonical
from hearthbook.policy import DEFAULT_POLICY, CategoryRule, InflowRule, Policy
from hearthbook.vocabulary import DEDUP_KEY
from tests.builders import bank_txn, make_silver, txn
from tests.compare import collect_dict, collect_rows


def test_toml_overrides_only_specified_fields():
    policy = Policy.from_toml("""
        window_start = 2026-01-01

        [[category_rules]]
        category = "娯楽"
        in_merchant = ["シネマ"]
        """)
    assert policy.window_start == date(2026, 1, 1)
    assert policy.category_rules == (CategoryRule("娯楽", in_merchant=("シネマ",)),)
    assert policy.inflow_rules == DEFAULT_POLICY.inflow_rules


def test_readme_example_is_valid_policy():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    example = readme.partition("```toml")[2].partition("```")[0]
    assert Policy.from_toml(example) != DEFAULT_POLICY


@pytest.mark.parametrize(
    "make",
    [
        lambda: CategoryRule("x", in_merchant=("",)),
        lambda: CategoryRule("x", in_merchant="shop"),
        lambda: InflowRule("x", "salary"),
        lambda: InflowRule("x", "expense"),
        lambda: Policy(
            inflow_rules=(InflowRule("x", "fee"), InflowRule("x", "refund"))
        ),
    ],
)
def test_invalid_rules_are_rejected(make):
    with pytest.raises(ValueError):
        make()


def test_keywords_are_matched_literally(spark):
    keywords = (".*", "a|b", "(", "it's", "\\E", "${x}", "😀")
    policy = Policy(category_rules=(CategoryRule("hit", in_merchant=keywords),))
    names = [*(f"<{keyword}>" for keyword in keywords), "a", "anything"]
    silver = make_silver(spark, *(txn(name, merchant_raw=name) for name in names))
    categories = collect_dict(
        canonical.build_ledger(silver, policy), DEDUP_KEY, "category_lv1"
    )
    assert categories == {name: "hit" if "<" in name else "その他" for name in names}


def test_policy_without_rules_does_not_reclassify_rows(spark):
    salary_txn = bank_txn(
        direction="inflow", description_raw="給料振込", transaction_kind="unknown"
    )
    ledger = canonical.build_ledger(
        make_silver(spark, salary_txn, txn(merchant_raw="AEON")),
        Policy(inflow_rules=(), category_rules=()),
    )
    actual = collect_rows(ledger, "transaction_kind", "category_lv1")
    assert actual == [("expense", "その他"), ("unknown", "その他")]


@pytest.mark.parametrize(
    "start", [date(2026, 1, 1), date(2025, 10, 15), date(2025, 2, 1)]
)
def test_custom_window_start_handles_mixed_date_formats(spark, start):
    parsed_dates = {
        "2026": date(2026, 1, 1),
        "2026-1": date(2026, 1, 1),
        " 2026-01-01": date(2026, 1, 1),
        "2025-12-31": date(2025, 12, 31),
        "2025-10-15": date(2025, 10, 15),
        "2025-10-9": date(2025, 10, 9),
        "2025-2": date(2025, 2, 1),
        "2025-1-31": date(2025, 1, 31),
    }
    silver = make_silver(spark, *(txn(text, txn_date=text) for text in parsed_dates))
    typed_df = canonical.typed(silver, Policy(window_start=start))
    expected = {
        text: txn_date for text, txn_date in parsed_dates.items() if txn_date >= start
    }
    assert collect_dict(typed_df, "txn_id", "txn_date") == expected
