"""Properties of the physical plans that the jobs rely on at scale."""

import io
import re
from contextlib import redirect_stdout
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, spark_partition_id

from hearthbook.operators import gold
from hearthbook.operators.groups import with_group_summary, with_previous
from hearthbook.operators.joins import join_dimension
from hearthbook.plans.books import PipelineContext
from hearthbook.sources.keyed_table import KeyedTable
from tests.compare import collect_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def largest_task_share(df: DataFrame) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_ledger_plan_has_one_scan_one_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = explain_plan(PipelineContext(spark, sample_dir).ledger)
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Python")) == (
        1,
        1,
        0,
    )


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    pre_shuffle_plan = explain_plan(
        PipelineContext(spark, sample_dir).ledger
    ).partition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_analysis_window_filter_is_pushed_down_to_parquet_scan(spark, sample_dir):
    plan = explain_plan(
        PipelineContext(spark, sample_dir).typed.select("amount_abs"), "formatted"
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(txn_date,2025-09\)", plan)
    assert "ReadSchema: struct<txn_date:string,amount:double>" in plan


def test_rule_codegen_stays_below_jit_method_size_limit(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    ledger = PipelineContext(session, sample_dir).ledger
    for df in [ledger, *(table.build(ledger) for table in gold.TABLES.values())]:
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < 8000


def test_keyed_table_read_and_lookup_do_not_shuffle_table(spark, warehouse):
    df = spark.range(100).selectExpr("id AS k", "id AS v")
    table = KeyedTable(warehouse, "t", df.schema, ["k"])
    table.merge(df)
    table.merge(df.withColumn("v", col("v") + 1))
    assert explain_plan(table.read()).count("Exchange") == 0
    for keys_df in (df, df.repartition(99, "k").distinct()):
        table_side_plan = explain_plan(table.lookup(keys_df)).partition("FileScan")[0]
        assert "Exchange" not in table_side_plan


@pytest.mark.parametrize(("load_size", "searched"), [(10, True), (100_000, False)])
def test_small_and_large_batches_merge_without_shuffling_target(
    spark, warehouse, load_size, searched
):
    df = spark.range(5, 1000).selectExpr("id AS k", "0L AS v")
    table = KeyedTable(warehouse, "t", df.schema, ["k"])
    table.merge(df)
    with patch.object(table, "_write", wraps=table._write) as write_spy:
        table.merge(spark.range(load_size).selectExpr("id AS k", "1L AS v"))
    plan = explain_plan(write_spy.call_args.args[0])
    assert ("LeftSemi" in plan) == searched
    # The incoming batch is the only Range source, and each use of it is shuffled once.
    assert plan.count("Exchange") == plan.count("Range")
    totals = table.read().selectExpr("count(*)", "sum(v)")
    assert collect_rows(totals) == [(max(1000, load_size), load_size)]


def test_small_merge_prunes_buckets_and_pushes_down_key_filter(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("hearthbook.sources.keyed_table.partitions_for", lambda _: 64)
    df = spark.range(100_000).selectExpr("string(id) AS k", "id AS v")
    table = KeyedTable(warehouse, "t", df.schema, ["k"])
    table.merge(df)
    with patch.object(table, "_write", wraps=table._write) as write_spy:
        table.merge(spark.range(10).selectExpr("string(id) AS k", "-1L AS v"))
    plan = explain_plan(write_spy.call_args.args[0], "formatted")
    assert int(re.search(r"SelectedBucketsCount: (\d+) out of 64", plan)[1]) <= 10
    assert re.search(r"PushedFilters: .*In\(k,", plan)
    assert table.read().filter("v < 0").count() == 10


def test_single_skewed_group_stays_distributed_across_partitions(spark):
    df = spark.range(80_000).selectExpr("id", "id DIV 100000 AS only_group")
    summary_df = with_group_summary(df, ["only_group"], "id", {"size": count("id")})
    lagged_df = with_previous(df, ["only_group"], "id", col("id"), block_size=500)
    assert largest_task_share(summary_df.filter("size = 80000")) < 0.25
    assert largest_task_share(lagged_df.filter("previous = id - 1")) < 0.25


@pytest.mark.parametrize("busy_key", ["7", "NULL"])
def test_large_dimension_join_spreads_skewed_key_across_partitions(spark, busy_key):
    fact_df = spark.range(40_000).selectExpr(
        "id", f"if(id % 3 = 0, id % 500, {busy_key}) AS k"
    )
    dimension_df = spark.range(400).selectExpr("id AS k", "-id AS entry")
    joined_df = join_dimension(fact_df, dimension_df, "k", "left")
    assert largest_task_share(joined_df) < 0.3
    assert collect_rows(joined_df) == collect_rows(
        fact_df.join(dimension_df, "k", "left")
    )
