"""Tests for overwrite, append and keyed tables, the run lock, and the scratch folder."""

import os
import time
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import LongType, StructType

from hearthbook.sizes import partitions_for
from hearthbook.sources.folders import Folder, materialize, new_scratch_folder
from hearthbook.sources.keyed_table import KeyedTable, stored_column
from hearthbook.sources.lock import RunInProgressError, run_lock
from hearthbook.sources.tables import (
    COMPACTED_WRITE,
    AppendTable,
    VersionNotFoundError,
    OverwriteTable,
)
from hearthbook.sources.warehouse import Warehouse
from tests.compare import collect_dict, collect_rows
from tests.stops import reopen_in_new_session, stop_at_write

SCHEMA = StructType().add("k", LongType()).add("v", LongType())


@pytest.fixture
def pairs(spark):
    def make_df(mapping: dict):
        columns = [
            pa.array(values, pa.int64())
            for values in (mapping.keys(), mapping.values())
        ]
        return spark.createDataFrame(pa.table(columns, SCHEMA.names), SCHEMA)

    return make_df


def keyed(warehouse, **options) -> KeyedTable:
    return KeyedTable(warehouse, "t", SCHEMA, ["k"], **options)


def content(df) -> dict:
    return collect_dict(df, "k", "v")


def test_draft_is_not_visible_until_committed(warehouse, pairs):
    warehouse.replace("t", pairs({1: 1}))
    draft = OverwriteTable(warehouse, "t").draft(pairs({2: 2}))
    assert (content(warehouse.read("t")), content(draft.rows)) == ({1: 1}, {2: 2})
    draft.commit()
    assert content(warehouse.read("t")) == {2: 2}


def test_rollback_skips_already_rolled_back_versions(warehouse, pairs):
    table = OverwriteTable(warehouse, "t")
    table.replace(pairs({1: 1}))
    table.replace(pairs({2: 2}))
    assert content(table.roll_back()) == {1: 1}
    table.replace(pairs({3: 3}))
    assert content(table.roll_back()) == {1: 1}
    with pytest.raises(VersionNotFoundError):
        table.roll_back()


def test_view_reflects_table_schema_change(warehouse, pairs):
    warehouse.replace("t", pairs({1: 1}))
    warehouse.define_view("alias", f"SELECT * FROM {warehouse.full_name('t')}")
    warehouse.replace("t", pairs({2: 2}).withColumn("w", lit("new")))
    assert collect_rows(warehouse.read("alias")) == [(2, 2, "new")]


def test_catalog_is_restored_from_path_with_special_characters(spark, tmp_path, pairs):
    warehouse = Warehouse(spark, str(tmp_path / "it's 家計 $x"), "awkward")
    warehouse.replace("t", pairs({1: 1}))
    warehouse.replace("t", pairs({2: 2}))
    restarted = reopen_in_new_session(warehouse)
    restarted.restore_names()
    assert content(warehouse.read("t")) == content(restarted.read("t")) == {2: 2}


def test_only_superseded_and_uncommitted_writes_are_unused(warehouse, pairs):
    table = OverwriteTable(warehouse, "t")
    for value in (1, 2, 3, 4):
        table.replace(pairs({1: value}))
    table.roll_back()
    table.draft(pairs({1: 99}))
    log_table = AppendTable(warehouse, "log", SCHEMA)
    for value in (5, 6, 7):
        log_table.append(pairs({1: value}))
    unused_df = warehouse.spark.read.parquet(*warehouse.unused_folders())
    # 3 is the current version, and 2 is retained for the next rollback.
    assert collect_rows(unused_df, "v") == [(1,), (4,), (99,)]


def test_appends_are_atomic_and_idempotent(warehouse, pairs):
    table = AppendTable(warehouse, "t", SCHEMA)
    table.append(pairs({1: 1}), "first")
    snapshot_df = table.read()
    with stop_at_write(1, recorded=False):
        table.append(pairs({2: 2}), "second")
    with stop_at_write(1, recorded=True):
        table.append(pairs({3: 3}), "third")
    reopened = AppendTable(warehouse, "t", SCHEMA)
    reopened.append(pairs({3: 3}), "third")
    assert content(reopened.read()) == content(warehouse.read("t")) == {1: 1, 3: 3}
    assert content(snapshot_df) == {1: 1}


def test_stale_writer_is_rejected(warehouse, pairs):
    stale_writer = OverwriteTable(warehouse, "t")
    warehouse.replace("t", pairs({1: 1}))
    with pytest.raises(RunInProgressError):
        stale_writer.replace(pairs({2: 2}))
    assert content(OverwriteTable(warehouse, "t").reopen()) == {1: 1}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_keyed_table_matches_reference_dict_across_compactions(warehouse, pairs):
    rng, expected = Random(1), {}
    for _ in range(8):
        warehouse = reopen_in_new_session(warehouse)
        table = keyed(warehouse, max_changes=2)
        batch = {rng.randrange(30): rng.randint(-2, 2) for _ in range(20)}
        table.merge(
            pairs(batch),
            update={"v": col("v") + stored_column("v")},
            delete_if=col("v") == 0,
        )
        totals = {
            key: expected.get(key, 0) + batch.get(key, 0) for key in expected | batch
        }
        expected = {key: value for key, value in totals.items() if value}
        assert content(warehouse.read("t")) == expected
    matched_df = table.lookup(pairs(dict.fromkeys(range(10), 0)))
    assert content(matched_df) == {
        key: value for key, value in expected.items() if key < 10
    }


def test_merge_writes_only_changed_rows(warehouse, pairs):
    table = keyed(warehouse, remember=["v"])
    is_negative = col("v") < 0
    table.merge(pairs({1: 1, 2: None, 3: 3, 4: 4}), "first")
    table.merge(
        pairs({1: 1, 2: None, 3: 30, 4: -1, 5: 5, 6: -1}),
        "second",
        delete_if=is_negative,
    )
    assert collect_rows(table.changes("second"), "k", "action", "old_v") == [
        (3, "update", 3),
        (4, "delete", 4),
        (5, "insert", None),
    ]
    table.merge(pairs({3: 31, 4: 40, 5: -1}), "third", delete_if=is_negative)
    assert content(table.read()) == {1: 1, 2: None, 3: 31, 4: 40}
    table.merge(pairs({3: 31}))
    assert table.labels == ["first", "second", "third"]


def test_small_changes_are_compacted_without_rewriting_large_table(
    spark, warehouse, pairs
):
    table = keyed(warehouse, max_changes=2)
    table.merge(spark.range(50_000).selectExpr("id AS k", "xxhash64(id) AS v"), "base")
    for batch in ({1: -1}, {2: 2}, {2: 20}, {3: 3}, {-4: 4}):
        table.merge(pairs(batch), delete_if=col("v") == -1)
    assert [version.label for version in table.live_versions[:-1]] == [
        "base",
        COMPACTED_WRITE,
    ]
    restarted = reopen_in_new_session(warehouse)
    restarted.restore_names()
    assert content(restarted.read("t").filter("k < 4 AND k != 0")) == {
        -4: 4,
        2: 20,
        3: 3,
    }


def test_changes_from_multiple_merges_can_be_aggregated(warehouse, pairs):
    table = keyed(warehouse)
    table.merge(pairs({1: 1}), "first")
    table.merge(pairs({1: 2}), "second")
    changes_df = table.changes("first").union(table.changes("second"))
    assert collect_rows(changes_df.groupBy("k").agg(max_by("v", "write_id"))) == [
        (1, 2)
    ]


def test_much_larger_batch_increases_bucket_count(warehouse, pairs, monkeypatch):
    table = keyed(warehouse)
    for key_count, buckets in [(50, 3), (40, 5), (25, 13)]:
        monkeypatch.setattr(
            "hearthbook.sources.keyed_table.partitions_for", lambda _, n=buckets: n
        )
        table.merge(pairs(dict.fromkeys(range(key_count), buckets)))
    assert [version.buckets for version in table.versions] == [3, 3, 13, 13]
    assert list(content(table.read()).values()) == [13] * 25 + [5] * 15 + [3] * 10


def test_partition_count_scales_with_input_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    assert partitions_for(session.range(10)) == spark.sparkContext.defaultParallelism
    assert partitions_for(session.range(2**30)) == 2048
    assert partitions_for(session.range(2**40)) == 5000


def test_lock_is_renewed_while_held_and_released_on_error(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(RunInProgressError), run_lock(folder, lease_seconds=2):
        time.sleep(2.5)
        with run_lock(folder, lease_seconds=2):
            pass
    assert folder.listing() == {}


def test_lock_from_crashed_run_expires(spark, tmp_path):
    (tmp_path / "dead").touch()
    os.utime(tmp_path / "dead", (time.time() - 59,) * 2)
    with run_lock(Folder(spark, str(tmp_path)), wait_seconds=10, lease_seconds=60):
        assert (tmp_path / "dead").exists()


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def fake_cluster_session(warehouse_dir: str) -> SimpleNamespace:
    """Return a stub cluster session with no checkpoint directory configured."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse_dir}, sparkContext=context
    )


def test_cluster_scratch_folder_never_falls_back_to_local_disk():
    assert new_scratch_folder(
        fake_cluster_session("hdfs:/tables"), "x"
    ).path.startswith("hdfs:/tables/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(fake_cluster_session("file:/home/tables"), "x")
