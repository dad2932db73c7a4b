"""Tests for diffing, rolling back, validating and reopening a build as an atomic unit."""

from datetime import datetime
from itertools import count
from unittest.mock import patch

import pytest

from hearthbook.operators import canonical, gold
from hearthbook.plans.batch import queries, steps
from hearthbook.plans.books import PipelineContext, JobConfig
from hearthbook.plans.validation import queries as validation
from hearthbook.sources.bundle import TableGroup
from hearthbook.vocabulary import BUILD_TABLE_GROUP, CLASSIFIED_TABLE
from tests.builders import flagged_txn, ingest_run, make_silver, txn, write_tables
from tests.compare import collect_dict, collect_rows
from tests.stops import SimulatedCrash, reopen_in_new_session


@pytest.fixture(scope="module")
def two_runs(tmp_path_factory) -> str:
    """Write two runs; the second updates an October row, moves one to November and inserts one."""
    second_run = {"run_id": "run_2"}
    return write_tables(
        tmp_path_factory.mktemp("two_runs"),
        ingest_runs=[
            ingest_run("run_1", datetime(2026, 3, 31, 23, 59)),
            ingest_run("run_2", datetime(2026, 4, 1)),
        ],
        silver_transactions=[
            txn("corrected", amount=10.0, owner_scope="family"),
            txn("corrected", amount=10.004, owner_scope="family", **second_run),
            flagged_txn("moved"),
            txn("moved", txn_date="2025-11-01", **second_run),
            txn(
                "new",
                txn_date="2025-11-01",
                direction="inflow",
                amount=5.0,
                **second_run,
            ),
            txn("old fee", txn_date="2025-03-01", transaction_kind="fee"),
        ],
    )


def test_diff_matches_rows_by_key_without_publishing(spark, two_runs, kept):
    diff = {
        row[:2]: row[2:]
        for row in collect_rows(queries.gold_build_diff(spark, two_runs, kept))
    }
    assert len(diff) == 12 and not kept.warehouse.has("monthly_cashflow_v2")
    assert diff["monthly_cashflow", "2025-10"] == (0, 0, 1, 0, -1010, -10.004)
    assert diff["monthly_cashflow", "2025-11"] == (1, 0, 0, 0, 0, -995)
    assert diff["monthly_spend_by_owner", "2025-10"] == (0, 1, 0, 1, 1010, 10.004)
    assert diff["data_completeness", "2025-10"] == (0, 0, 1, 0, 2, 1)
    assert diff["review_queue_detail", "2025-10"] == (0, 1, 0, 0, 1000, 0)


def test_rollback_restores_all_eight_tables_to_first_build(spark, two_runs, kept):
    rollback_df = queries.gold_build_rollback(spark, two_runs, kept)
    report = {row[:2]: row[2:] for row in collect_rows(rollback_df)}
    table_names = [*gold.TABLES, "acceptance_gate"]
    assert all(
        report["rolled_back", name] == report["first", name] for name in table_names
    )
    assert {report["second", name][0] for name in table_names} == {2} and len(
        report
    ) == 24
    assert report["first", "monthly_cashflow"] == (1, 1, -1010)
    assert report["second", "review_queue_detail"] == (2, 0, 0)
    assert [report[stage, "acceptance_gate"] for stage in ("first", "second")] == [
        (1, 10, 0),
        (2, 10, 1),
    ]
    reopened_warehouse = reopen_in_new_session(kept.warehouse)
    steps.roll_back(reopened_warehouse)
    assert collect_rows(
        reopened_warehouse.read("monthly_cashflow_v2"), "net_cashflow"
    ) == [(-1010,)]


def test_publish_is_atomic_on_crash_during_view_creation(spark, warehouse):
    steps.refresh(make_silver(spark, flagged_txn("a", amount=1.0)), warehouse)
    classified_df = canonical.build_classified(
        make_silver(spark, flagged_txn("a", amount=2.0))
    )
    draft = steps.write_draft_build(classified_df, warehouse)
    published_amounts_sql = " UNION ".join(
        f"SELECT abs({table.headline}) FROM {warehouse.full_name(name)}"
        for name, table in gold.TABLES.items()
        if not table.headline.endswith("count")
    )
    for views_before_crash, expected in [(0, 1), (1, 2)]:
        call_counter, original_define_view = count(), warehouse.define_view

        def define_view_or_crash(*args: str) -> None:
            if next(call_counter) >= views_before_crash:
                raise SimulatedCrash
            original_define_view(*args)

        with patch.object(
            warehouse, "define_view", define_view_or_crash
        ), pytest.raises(SimulatedCrash):
            TableGroup(warehouse, BUILD_TABLE_GROUP).publish(draft.parts)
        assert collect_rows(spark.sql(published_amounts_sql)) == [(expected,)]


def test_counts_violations_in_legacy_and_stale_tables(spark, two_runs):
    violations_df = queries.stored_build_validation(spark, two_runs).filter(
        "violation_count > 0"
    )
    # Legacy Gold differs from the repaired ledger in all three months for cashflow and savings,
    # in two months for both spend tables and completeness, and in October for both review tables.
    assert collect_rows(violations_df) == [
        ("legacy", "duplicate_keys", 2),
        ("legacy", "excluded_spend", 1),
        ("legacy", "inflow_expense", 1),
        ("legacy", "other_share", 2),
        ("legacy", "scope", 1),
        ("mixed", "gold_vs_ledger", 2 * 3 + 3 * 2 + 2),
        ("mixed", "other_share", 2),
        ("mixed", "scope", 1),
    ]


def test_validations_detect_corruption_in_stored_build(spark, empty_dir, warehouse):
    build = steps.rebuild(make_silver(spark, flagged_txn("a")), warehouse)
    table_group = TableGroup(warehouse, BUILD_TABLE_GROUP)
    config = JobConfig(warehouse, last_build=True)
    table_group.amend(
        CLASSIFIED_TABLE, build.ledger.union(build.ledger.replace("outflow", "inflow"))
    )
    corruptions = {
        "monthly_cashflow": {"2025-10": "2025-01"},
        "monthly_spend_by_category": {"生活": "その他"},
        "review_queue_count": {1: 21},
    }
    for name, replacements in corruptions.items():
        table_group.amend(f"{name}_v2", build.tables[name].replace(replacements))

    def run_query(query, *columns: str) -> list[tuple]:
        return collect_rows(query(spark, empty_dir, config), *columns)

    assert run_query(validation.val_duplicate_key_count) == [(1,)]
    assert run_query(validation.val_inflow_expense_count) == [(1,)]
    assert run_query(validation.val_scope_range, "min_month") == [("2025-01",)]
    assert run_query(validation.val_other_share, "total_spend", "other_share") == [
        (1000, 1)
    ]
    assert run_query(validation.val_review_distribution, "review_count") == [(21,)]
    passed_df = queries.stored_build_validation(spark, empty_dir, config).filter(
        "violation_count = 0"
    )
    assert list(collect_dict(passed_df, "check_name", "build_name")) == [
        "excluded_spend",
        "formula",
    ]


def test_stage_views_restored_in_new_session_match_pipeline(spark, messy_dir, kept):
    queries.gold_rebuild(spark, messy_dir, kept)
    reopened_warehouse = reopen_in_new_session(kept.warehouse)
    ctx = PipelineContext(spark, messy_dir)
    reopened_warehouse.restore_names()
    stage_dfs = ctx.typed, ctx.deduped, ctx.ledger, canonical.with_qa_issue(ctx.ledger)
    for name, stage_df in zip(steps.STAGE_VIEWS, stage_dfs):
        assert reopened_warehouse.read(name).dtypes == stage_df.dtypes
        assert collect_rows(reopened_warehouse.read(name)) == collect_rows(stage_df)
