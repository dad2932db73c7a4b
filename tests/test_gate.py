"""Data quality checks. Most cannot fail on a correct build, so these tests corrupt the tables."""

import pytest
from pyspark.sql.functions import lit

from hearthbook.operators import gate, gold, gold_checks
from hearthbook.plans.batch.queries import val_schema_contract
from hearthbook.sources.folders import materialize
from tests.builders import (
    account,
    bank_txn,
    flagged_txn,
    make_input_df,
    make_ledger,
    txn,
)
from tests.compare import collect_dict, collect_rows


@pytest.fixture(scope="module")
def ledger(spark):
    """Return a ledger whose metrics are exactly at every check threshold."""
    rows = [flagged_txn(str(i), amount=200_000.0) for i in range(20)]
    rows.append(txn("vague", amount=1_000_000.0, category_lv1="未分類"))
    return materialize(make_ledger(spark, *rows))


@pytest.fixture(scope="module")
def tables(ledger):
    return {
        name: materialize(table.build(ledger)) for name, table in gold.TABLES.items()
    }


def test_build_at_thresholds_passes_and_records_results(ledger, tables):
    results_df = gate.to_stored_results(gate.validate_build(ledger, tables))
    assert len(set(collect_rows(results_df, "checked_at", "status"))) == 1
    passed = collect_dict(results_df.filter("status = 'PASS'"), "check_id", "detail")
    assert list(passed.values()) == [
        "min_year_month=2025-10",
        "duplicate_keys=0",
        "rows=0",
        "rows=0",
        "mismatch_months=0",
        "max_unclassified_share=0.2",
        "max_monthly_review_count=20",
        "min_owner_scope_count=1",
        "distinct_status=1",
        "months_over_5m=0",
    ]


def with_values(**values):
    return lambda rows: rows.withColumns(
        {name: lit(value) for name, value in values.items()}
    )


def emptied(rows):
    return rows.limit(0)


def tripled(rows):
    return rows.union(rows).union(rows)


UNCLASSIFIED_CHECK = "E1_unclassified_ratio_le_20pct"


@pytest.mark.parametrize(
    ("table", "damage", "check_id", "observed"),
    [
        ("ledger", with_values(year_month="2025-08"), "A1_scope_min_month", 202508),
        ("ledger", tripled, "B1_duplicate_keys", 21),
        ("ledger", with_values(direction="Inflow"), "C1_inflow_expense_anomaly", 21),
        ("ledger", with_values(transaction_kind="fee"), "C2_excluded_kind_spend", 21),
        ("monthly_cashflow", with_values(net_cashflow=1.0), "D2_cashflow_formula", 1),
        (
            "monthly_spend_by_category",
            with_values(category_lv1="その他"),
            UNCLASSIFIED_CHECK,
            1,
        ),
        (
            "monthly_spend_by_category",
            with_values(spend_amount=None),
            UNCLASSIFIED_CHECK,
            None,
        ),
        (
            "review_queue_count",
            with_values(review_count=21),
            "F1_review_queue_le_20",
            21,
        ),
        ("review_queue_count", emptied, "F1_review_queue_le_20", None),
        ("monthly_spend_by_owner", emptied, "F2_owner_coverage_check", None),
        ("data_completeness", emptied, "X1_data_completeness_presence", 0),
    ],
)
def test_each_corruption_fails_only_the_expected_check(
    ledger, tables, table, damage, check_id, observed
):
    build = {"ledger": ledger, **tables}
    build[table] = damage(build[table])
    violations_df = gate.validate_build(build.pop("ledger"), build).filter(
        "status != 'PASS'"
    )
    assert collect_rows(violations_df.drop("metric")) == [(check_id, "FAIL", observed)]


def test_excessive_monthly_spend_only_warns(ledger, tables):
    inflate_spend = with_values(
        real_spend_amount=5_000_001.0, net_cashflow=-5_000_001.0
    )
    build = tables | {"monthly_cashflow": inflate_spend(tables["monthly_cashflow"])}
    violations_df = gate.validate_build(ledger, build).filter("status != 'PASS'")
    assert collect_rows(violations_df) == [
        ("X2_spend_scale_sanity", "WARN", "months_over_5m", 1)
    ]


def test_household_cashflow_check_tolerates_rounding_error(spark):
    rows = [
        bank_txn(
            f"{i}", source_name=f"bank_{i % 5}", amount=i / 7, transaction_kind=kind
        )
        for i, kind in enumerate(["income", "expense"] * 40)
    ]
    accounts = make_input_df(
        spark, "source_accounts", [account(f"bank_{i}") for i in range(5)]
    )
    totals = gate.compute_household_totals(make_ledger(spark, *rows), accounts)
    statuses = collect_dict(
        gate.validate_households(totals, accounts), "check_id", "status"
    )
    assert statuses["D2_cashflow_formula"] == "PASS"


def test_full_build_matches_dashboard_schema_contract(spark, messy_dir):
    schema_report = val_schema_contract(spark, messy_dir)
    assert collect_rows(schema_report, "as_expected") == [(True,)] * 21
    assert collect_rows(
        schema_report.filter("table_name = 'review_queue_count_v2'").drop("table_name")
    ) == [
        (1, "year_month", "string", True),
        (2, "review_reason", "string", True),
        (3, "review_count", "bigint", True),
    ]


def test_detects_type_changes_and_added_columns(tables):
    drifted_df = with_values(row_count=1.0, note="")(tables["data_completeness"])
    schema_report = gold_checks.check_table_schemas(
        tables | {"data_completeness": drifted_df}
    )
    assert collect_rows(schema_report.filter("NOT as_expected"), "column_name") == [
        ("note",),
        ("row_count",),
    ]


def test_detects_negative_spend_and_net_cashflow_mismatch(tables):
    invalid_df = with_values(real_spend_amount=-1.0)(tables["monthly_cashflow"])
    sign_report = gold_checks.check_spend_signs(
        tables | {"monthly_cashflow": invalid_df}
    )
    assert collect_rows(sign_report.filter("negative_count > 0"), "table_name") == [
        ("monthly_cashflow",)
    ]
    assert collect_rows(gold_checks.recompute_cashflow(invalid_df), "mismatch") == [
        (True,)
    ]
