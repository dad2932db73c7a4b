"""Tests for the batch refresh: reruns, crash recovery, locking and legacy table migration."""

import pytest
from pyspark.sql.functions import lit

from hearthbook import catalogue
from hearthbook.operators import gold
from hearthbook.plans.batch import queries, steps
from hearthbook.plans.books import JobConfig
from hearthbook.plans.linking.queries import merchant_alias_groups
from hearthbook.plans.matching.queries import refund_purchase_match
from hearthbook.plans.validation.queries import silver_contract_violations
from hearthbook.sources.lock import RunInProgressError
from hearthbook.sources.schemas import SchemaMismatchError
from hearthbook.sources.tables import VersionNotFoundError
from tests.builders import flagged_txn, make_silver, txn
from tests.compare import assert_matches_sql, collect_dict, collect_rows
from tests.stops import reopen_in_new_session, run_with_crashes


def published_spend(warehouse) -> dict[str, float]:
    return collect_dict(
        warehouse.read("monthly_cashflow"), "year_month", "real_spend_amount"
    )


def test_stable_views_reflect_rebuild_that_drops_a_month(spark, warehouse):
    steps.refresh(
        make_silver(spark, txn("a"), txn("b", txn_date="2025-11-01")), warehouse
    )
    assert published_spend(warehouse) == {"2025-10": 1000, "2025-11": 1000}

    steps.rebuild(make_silver(spark, txn("a", amount=7.0)), warehouse)
    assert published_spend(warehouse) == {"2025-10": 7}


def test_stages_gate_and_summary_can_be_queried_by_name(spark, warehouse):
    steps.refresh(make_silver(spark, txn("a"), txn("a")), warehouse)
    stages = ("typed", "deduped", "reclassified", "qa")
    assert [spark.table(f"canonical_{stage}_v2").count() for stage in stages] == [
        2,
        1,
        1,
        1,
    ]
    gate_results_df = warehouse.read(steps.GATE_TABLE)
    assert gate_results_df.columns == ["checked_at", "check_id", "status", "detail"]
    # The only failed check is the empty review queue, which did not block the cutover.
    assert collect_rows(warehouse.read(steps.GATE_SUMMARY_VIEW).drop("checked_at")) == [
        (1, 0, 9)
    ]
    assert published_spend(warehouse) == {"2025-10": 1000}


def test_replaces_legacy_tables_and_views_without_data_loss(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.full_name("monthly_cashflow"))
    spark.range(4).write.saveAsTable(warehouse.full_name("review_queue_count_v2"))
    spark.sql(
        f"CREATE VIEW {warehouse.full_name('data_completeness')} AS SELECT 1 AS old"
    )

    for _ in range(2):
        steps.refresh(make_silver(spark, flagged_txn("a")), warehouse)

    table_types = {
        table.name: table.tableType
        for table in spark.catalog.listTables(warehouse.name)
    }
    assert {table_types[name] for name in gold.TABLES} == {"VIEW"}
    assert {warehouse.read(name).count() for name in gold.TABLES} == {1}
    assert sorted(
        warehouse.read(name).count() for name in table_types if "_legacy_" in name
    ) == [3, 4]


def test_completes_partial_cutover(spark, warehouse):
    steps.refresh(make_silver(spark, txn("a")), warehouse)
    spark.sql(f"DROP VIEW {warehouse.full_name('monthly_cashflow')}")
    steps.cut_over(warehouse)
    assert published_spend(warehouse) == {"2025-10": 1000}


def test_enforced_gate_blocks_publishing_a_failing_build(spark, warehouse):
    steps.refresh(make_silver(spark, flagged_txn("a")), warehouse, enforce_gate=True)
    unclassified_df = make_silver(
        spark, flagged_txn("a", amount=5.0, category_lv1="未分類")
    )
    with pytest.raises(steps.GateFailedError, match="max_unclassified_share=1.0"):
        steps.refresh(unclassified_df, warehouse, enforce_gate=True)
    assert published_spend(warehouse) == {"2025-10": 1000}
    assert collect_rows(warehouse.read(steps.GATE_SUMMARY_VIEW), "fail_count") == [(0,)]
    assert (
        warehouse.read(steps.REJECTED_GATE_TABLE).filter("status = 'FAIL'").count() == 1
    )


def test_refresh_recovers_from_crashes_and_session_restarts(
    spark, messy_dir, warehouse
):
    def refresh(target_warehouse):
        return queries.manual_batch_refresh(
            spark, messy_dir, JobConfig(target_warehouse)
        )

    result_df = run_with_crashes(refresh, warehouse, stops=[(1, False), (1, True)])
    assert_matches_sql(result_df, "manual_batch_refresh", messy_dir)


def test_reports_can_read_the_stored_ledger_without_silver(
    spark, messy_dir, empty_dir, kept
):
    queries.gold_rebuild(spark, messy_dir, kept)
    config = JobConfig(reopen_in_new_session(kept.warehouse), last_build=True)
    for report in (refund_purchase_match, merchant_alias_groups):
        assert collect_rows(report(spark, empty_dir, config)) == collect_rows(
            report(spark, messy_dir)
        )


def test_build_can_be_validated_and_published_in_new_sessions(
    spark, messy_dir, empty_dir, kept
):
    with pytest.raises(VersionNotFoundError):
        queries.acceptance_gate(
            spark, messy_dir, JobConfig(kept.warehouse, last_build=True)
        )
    queries.gold_rebuild(spark, messy_dir, kept)
    assert not kept.warehouse.has("monthly_cashflow")
    for name in ("acceptance_gate", "val_cashflow_recomputed", "publish_stable_names"):
        config = JobConfig(reopen_in_new_session(kept.warehouse), last_build=True)
        assert_matches_sql(
            catalogue.queries()[name](spark, empty_dir, config), name, messy_dir
        )


def test_lock_rejects_concurrent_refresh(spark, warehouse):
    with warehouse.exclusive(steps.JOB), pytest.raises(RunInProgressError):
        steps.refresh(make_silver(spark, txn("a")), warehouse)


@pytest.mark.parametrize(
    "job", [queries.manual_batch_refresh, silver_contract_violations]
)
def test_rejects_silver_schema_mismatch(spark, tmp_path, job):
    invalid_df = make_silver(spark, txn()).drop("run_id").withColumn("amount", lit("1"))
    invalid_df.write.parquet(str(tmp_path / "silver_transactions.parquet"))
    expected_error = "run_id is missing; amount is string, expected double"
    with pytest.raises(SchemaMismatchError, match=expected_error):
        job(spark, str(tmp_path))
