"""Tests that each task sorts only a small split of Silver, regardless of table or cluster size."""

import shutil
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from hearthbook import catalogue
from hearthbook.operators import groups, loads
from hearthbook.sources.inputs import InputReader
from hearthbook.sources.keyed_table import KeyedTable
from tests.builders import account, ingest_run, txn, write_tables
from tests.compare import assert_matches_sql, collect_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
FILES, ROWS_PER_FILE, FILE_BYTES = 8, 5, 5 * 2**20

DEDUP_QUERIES = [
    "acceptance_gate",
    "acceptance_gate_summary",
    "approx_spend_quantiles",
    "billing_month_crosswalk",
    "canonical_categories",
    "canonical_deduped",
    "canonical_incremental_upsert",
    "canonical_qa",
    "canonical_reclassified",
    "card_settlement_reconciliation",
    "cashflow_restatements",
    "category_rule_hits",
    "category_suggestion_model",
    "data_completeness",
    "failed_run_retraction",
    "gated_household_publish",
    "gold_rebuild",
    "household_monthly_report",
    "household_outflow_breakdown",
    "household_savings_trend",
    "household_top_payees",
    "stream_canonical_upsert",
]

SCALED_SHUFFLE_QUERIES = [
    "acceptance_gate_summary",
    "approx_spend_quantiles",
    "billing_month_crosswalk",
    "canonical_categories",
    "canonical_deduped",
    "canonical_incremental_upsert",
    "canonical_qa",
    "canonical_reclassified",
    "card_settlement_reconciliation",
    "cashflow_restatements",
    "category_rule_hits",
    "category_suggestion_model",
    "data_completeness",
    "failed_run_retraction",
    "gated_household_publish",
    "gold_rebuild",
    "household_monthly_report",
    "household_outflow_breakdown",
    "household_savings_trend",
    "household_top_payees",
    "stream_canonical_upsert",
]


def rows_per_task(df: DataFrame) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory) -> str:
    """Input tables with large Silver files, padded with a test-only column that is never read."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("large"),
        files=FILES,
        silver_transactions=[txn(f"t{i}") for i in range(FILES * ROWS_PER_FILE)],
        source_accounts=[account("card_1")],
        ingest_runs=[ingest_run("run_1", datetime(2025, 11, 1))],
    )
    padding = pa.array([bytes(FILE_BYTES // ROWS_PER_FILE)] * ROWS_PER_FILE)
    for file in Path(data_dir, "silver_transactions.parquet").iterdir():
        padded = pq.read_table(file).append_column("padding", padding)
        pq.write_table(padded, file, compression="none", use_dictionary=False)
    return data_dir


@pytest.fixture
def one_core(spark) -> SparkSession:
    """A session that partitions file scans as if it had a single core."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session


@pytest.fixture
def sorted_per_task(monkeypatch) -> list[int]:
    """Record the Silver row count of each partition before deduplication."""
    counts, top_per_group = [], groups.top_per_group

    def record_input_counts(df, *args):
        if "amount_raw" in df.columns:
            partition_sizes = df.groupBy(spark_partition_id()).count().collect()
            counts.extend(row["count"] for row in partition_sizes)
        return top_per_group(df, *args)

    monkeypatch.setattr(groups, "top_per_group", record_input_counts)
    return counts


@pytest.fixture
def one_partition(spark) -> SparkSession:
    """A session with too few shuffle partitions for the large files."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


@pytest.fixture
def kept_per_task(monkeypatch) -> list[int]:
    """Record the deduplicated row count of each partition after the shuffle."""
    counts, top_per_group = [], groups.top_per_group

    def record_output_counts(df, *args):
        deduped_df = top_per_group(df, *args)
        if "amount_raw" in df.columns:
            counts.extend(rows_per_task(deduped_df))
        return deduped_df

    monkeypatch.setattr(groups, "top_per_group", record_output_counts)
    return counts


@pytest.mark.parametrize("name", DEDUP_QUERIES)
def test_dedup_tasks_sort_only_small_splits(one_core, large_dir, sorted_per_task, name):
    catalogue.queries()[name](one_core, large_dir)
    assert sum(sorted_per_task) == FILES * ROWS_PER_FILE
    assert max(sorted_per_task) <= 2 * ROWS_PER_FILE


def test_silver_written_by_job_is_also_split(
    one_core, large_dir, sorted_per_task, monkeypatch
):
    monkeypatch.setattr("hearthbook.sources.splits._SPLIT_BYTES", 2**14)
    one_core.conf.set("spark.sql.files.maxPartitionNum", FILES)
    catalogue.queries()["uploads_to_published_gold"](one_core, large_dir)
    assert sum(sorted_per_task) == FILES * ROWS_PER_FILE
    assert max(sorted_per_task) <= 2 * ROWS_PER_FILE


def test_small_splits_preserve_rows_and_session_state(one_core, large_dir):
    original_conf = one_core.conf.getAll
    silver = InputReader(one_core, large_dir).silver
    unsplit_df = one_core.read.parquet(f"{large_dir}/silver_transactions.parquet").drop(
        "padding"
    )
    assert (silver.rdd.getNumPartitions(), unsplit_df.rdd.getNumPartitions()) == (
        FILES // 2,
        1,
    )
    assert silver.sort("txn_id").collect() == unsplit_df.sort("txn_id").collect()
    assert silver.sparkSession is one_core
    assert one_core.conf.getAll == original_conf
    assert (
        one_core.range(1).rdd.toDF("id long").sparkSession.conf.getAll == original_conf
    )
    assert one_core.catalog.listTables("global_temp") == []


def test_caller_scan_config_is_respected(one_core, large_dir):
    one_core.conf.set(MAX_PARTITION_BYTES_KEY, "6m")
    assert InputReader(one_core, large_dir).silver.rdd.getNumPartitions() == FILES
    one_core.conf.unset(MAX_PARTITION_BYTES_KEY)
    one_core.conf.set("spark.sql.files.openCostInBytes", "16m")
    assert InputReader(one_core, large_dir).silver.rdd.getNumPartitions() == FILES


@pytest.mark.parametrize("name", SCALED_SHUFFLE_QUERIES)
def test_large_table_gets_more_shuffle_partitions(
    one_partition, large_dir, kept_per_task, name
):
    catalogue.queries()[name](one_partition, large_dir)
    assert sum(kept_per_task) == FILES * ROWS_PER_FILE
    assert max(kept_per_task) <= FILES * ROWS_PER_FILE / 2


@pytest.mark.parametrize(
    "name", ["canonical_deduped", "lost_transactions", "run_order_audit"]
)
def test_scaling_shuffle_partitions_preserves_results(
    one_partition, messy_dir, monkeypatch, name
):
    monkeypatch.setattr("hearthbook.sizes._SORTED_BYTES", 2**12)
    assert_matches_sql(
        catalogue.queries()[name](one_partition, messy_dir), name, messy_dir
    )


@pytest.mark.parametrize("busy_key", ["7", "NULL"])
def test_prefilter_keeps_partitions_small_with_skewed_key(
    one_partition, monkeypatch, busy_key
):
    monkeypatch.setattr("hearthbook.sizes._SORTED_BYTES", 2**12)
    df = one_partition.range(6000).selectExpr(
        "id", f"if(id % 3 = 0, id % 500, {busy_key}) AS k"
    )
    candidates = groups.prefilter_group_candidates(df, ["k"], ["id"])
    assert max(rows_per_task(candidates)) < 300
    actual, expected = (
        groups.first_per_group(frame, ["k"], ["id"]) for frame in (candidates, df)
    )
    assert collect_rows(actual) == collect_rows(expected)


def test_prefilter_skips_small_and_unknown_size_inputs(one_partition):
    small_df = one_partition.range(10)
    for df in (small_df, one_partition.createDataFrame(small_df.rdd, small_df.schema)):
        assert groups.prefilter_group_candidates(df, ["id"], ["id"]) is df


def test_retraction_scales_write_and_lookup_partitions(
    one_partition, large_dir, tmp_path
):
    silver_dir = "silver_transactions.parquet"
    row_count = FILES * ROWS_PER_FILE
    shutil.copytree(Path(large_dir, silver_dir), tmp_path / silver_dir)
    data_dir = write_tables(
        tmp_path,
        silver_transactions=[txn(f"t{i}", run_id="run_2") for i in range(row_count)],
        ingest_runs=[ingest_run("run_2", datetime(2025, 12, 1), "failed")],
    )
    one_partition.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    with (
        patch.object(loads, "materialize", wraps=loads.materialize) as materialize_spy,
        patch.object(
            KeyedTable, "_write", autospec=True, side_effect=KeyedTable._write
        ) as write_spy,
    ):
        changes = catalogue.queries()["failed_run_retraction"](one_partition, data_dir)
    assert [call.args[-1] for call in write_spy.call_args_list] == [3, 3]
    _, candidate_counts, _ = (
        rows_per_task(call.args[0]) for call in materialize_spy.call_args_list
    )
    assert sum(candidate_counts) == row_count
    assert max(candidate_counts) <= row_count / 2
    assert_matches_sql(changes, "failed_run_retraction", data_dir)
