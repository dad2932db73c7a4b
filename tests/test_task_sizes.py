"""Tests that high-cardinality shuffles scale up when the session has too few shuffle partitions."""

import re
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hearthbook import catalogue
from hearthbook.operators import households
from hearthbook.plans.books import JobConfig
from hearthbook.sources import splits
from hearthbook.sources.warehouse import Warehouse
from hearthbook.vocabulary import DEDUP_KEY
from tests.compare import assert_matches_sql, collect_rows
from tests.test_plans import explain_plan

HIGH_CARDINALITY_KEYS = [
    ("household_top_payees", ["source_name", "payee", "household_id"]),
    ("household_monthly_report", ["source_name", "household_id"]),
    ("unusual_spend_months", ["source_name", "household_id"]),
    (
        "gated_household_publish",
        ["source_name", "spend_category", "spend_owner", "status"],
    ),
    ("household_acceptance_gate", ["source_name", "household_id"]),
    ("household_outflow_breakdown", ["source_name", "household_id"]),
    ("month_to_date_spend", ["source_name"]),
    ("gold_incremental_refresh", ["source_name"]),
    ("household_savings_trend", ["source_name"]),
    ("card_settlement_reconciliation", ["account_name"]),
]


@pytest.fixture
def too_few(spark, monkeypatch) -> SparkSession:
    """A session with one shuffle partition and size limits that treat a few kilobytes as large."""
    monkeypatch.setattr("hearthbook.sizes._SORTED_BYTES", 2**10)
    monkeypatch.setattr("hearthbook.sizes._MOST_PARTITIONS", 4)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Record every DataFrame passed to a ``DataFrameWriter``."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def record_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
    return written_dfs


def partition_counts(dfs: Iterable[DataFrame], key: str) -> set[int]:
    """Return the partition counts of the shuffles in ``dfs`` whose hash keys include ``key``."""
    shuffle_pattern = rf"Exchange hashpartitioning\(.*\b{key}#.*, (\d+)\), [A-Z]"
    return {
        int(count)
        for df in dfs
        for count in re.findall(shuffle_pattern, explain_plan(df))
    }


def test_scaling_skips_small_streaming_and_unknown_size_inputs(too_few):
    small_df = too_few.range(10)
    streaming_df = too_few.readStream.format("rate").load()
    for df in (
        small_df,
        streaming_df,
        too_few.createDataFrame(small_df.rdd, small_df.schema),
    ):
        assert splits.scale_shuffle_partitions(df) is df


def test_scaling_preserves_partial_aggregation_and_caller_session(too_few, written):
    original_conf = too_few.conf.getAll
    counts = (
        too_few.range(6000)
        .selectExpr("if(id % 3 = 0, id, NULL) AS k")
        .groupBy("k")
        .count()
    )
    result = splits.scale_shuffle_partitions(counts)
    assert partition_counts(written, "k") == {4}
    assert "partial_count" in explain_plan(written[0]).partition("Exchange")[2]
    assert collect_rows(result) == collect_rows(counts)
    assert result.sparkSession is too_few
    assert too_few.conf.getAll == original_conf
    assert too_few.catalog.listTables("global_temp") == []


def test_scaling_tolerates_launch_time_config_in_session(too_few, written):
    too_few._jconf.setConfString("spark.driver.extraJavaOptions", "-Xss4m")
    too_few.conf.set("parquet.page.size", "4096")
    assert splits.scale_shuffle_partitions(too_few.range(6000)).count() == 6000
    assert written[0].sparkSession.conf.get("parquet.page.size") == "4096"


@pytest.mark.parametrize(("own", "used"), [("1m", 2**20), ("1g", 2**24)])
def test_scaling_caps_aqe_advisory_partition_size(too_few, written, own, used):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    too_few.conf.set(conf_key, own)
    splits.scale_shuffle_partitions(too_few.range(6000))
    assert written[0].sparkSession.conf.get(conf_key) == str(used)


@pytest.mark.parametrize("name", ["category_suggestion_model", "review_kind_model"])
def test_model_scoring_scales_shuffle_partitions(
    spark, too_few, messy_dir, written, name
):
    result = catalogue.queries()[name](too_few, messy_dir)
    for key in ("token", "_tokens", "_profile"):
        assert partition_counts([*written, result], key) == {4}
    assert collect_rows(result) == collect_rows(
        catalogue.queries()[name](spark, messy_dir)
    )


@pytest.mark.parametrize(("name", "keys"), HIGH_CARDINALITY_KEYS)
def test_report_aggregation_scales_shuffle_partitions(
    too_few, messy_dir, written, name, keys
):
    result = catalogue.queries()[name](too_few, messy_dir)
    for key in keys:
        assert partition_counts([*written, result], key) == {4}
    assert_matches_sql(result, name, messy_dir)


def test_savings_trend_scales_shuffle_partitions_for_many_households(too_few, written):
    cashflow = too_few.range(600).selectExpr(
        "id DIV 3 AS household_id",
        "concat('2026-0', id % 3 + 1) AS year_month",
        "5D AS income_amount",
        "3D AS real_spend_amount",
        "2D AS net_cashflow",
    )
    trend = households.compute_savings_trend(cashflow)
    assert partition_counts([*written, trend], "household_id") == {4}
    expected = [
        (household_id, savings) for household_id in range(200) for savings in (2, 4, 6)
    ]
    assert collect_rows(trend, "household_id", "cumulative_savings") == expected


def test_acceptance_gate_key_count_scales_shuffle_partitions(
    too_few, messy_dir, written
):
    config = JobConfig(Warehouse.for_trial(too_few), last_build=True)
    catalogue.queries()["gold_rebuild"](too_few, messy_dir, config)
    written.clear()
    summary = catalogue.queries()["acceptance_gate_summary"](too_few, messy_dir, config)
    assert partition_counts(written, DEDUP_KEY) == {4}
    assert_matches_sql(summary, "acceptance_gate_summary", messy_dir)
