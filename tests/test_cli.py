"""Tests for the CLI, run in-process with the shared test SparkSession."""

import re
from pathlib import Path

import pytest

from hearthbook import catalogue
from hearthbook.cli import main
from tests.builders import flagged_txn, txn, write_tables
from tests.compare import collect_rows


@pytest.fixture
def data(spark, tmp_path):
    rows = [txn("a"), flagged_txn("b", txn_date="2026-01-05", category_lv1="未分類")]
    yield ["--data", write_tables(tmp_path / "data", files=2, silver_transactions=rows)]
    spark.catalog.setCurrentDatabase("default")


def test_list_prints_every_query(capsys):
    assert main(["list"]) == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(catalogue.queries())


def test_every_query_is_documented():
    text = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "queries.md")
        .read_text(encoding="utf-8")
    )
    assert sorted(re.findall(r"^### (\w+)$", text, re.MULTILINE)) == sorted(
        catalogue.queries()
    )


def test_run_accepts_policy_file_and_query_options(spark, tmp_path, data):
    (tmp_path / "policy.toml").write_text("window_start = 2026-01-01")
    options = ["--policy", str(tmp_path / "policy.toml"), "--as-of", "2026-01-20"]
    output_path = str(tmp_path / "out")
    assert (
        main(["run", "review_backlog_aging", *data, *options, "--output", output_path])
        == 0
    )
    assert collect_rows(spark.read.parquet(output_path), "age_band", "open_count") == [
        ("1-30", 1)
    ]


def test_files_per_batch_sets_micro_batch_size(tmp_path, data):
    warehouse_args = ["--warehouse", f"{tmp_path}/books", "--database", "paced"]
    assert (
        main(
            [
                "run",
                "stream_run_quality",
                *data,
                *warehouse_args,
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert len(list(tmp_path.glob("books/_checkpoints/*/commits/[0-9]*"))) == 2


def test_sql_reads_tables_from_previous_session(tmp_path, data, capsys):
    warehouse_args = ["--warehouse", f"{tmp_path}/books"]
    main(["run", "monthly_cashflow", *data, *warehouse_args, "--database", "earlier"])
    statement = """
        SELECT concat(sum(real_spend_amount), '/', (SELECT count(*) FROM canonical_deduped_v2))
        FROM monthly_cashflow_v2
    """
    assert main(["sql", statement, *data, *warehouse_args, "--database", "later"]) == 0
    assert "2000.0/2" in capsys.readouterr().out


def test_gold_rollback_persists_across_sessions(tmp_path, data, capsys):
    warehouse_args = ["--warehouse", f"{tmp_path}/books"]
    refresh_args = [
        "run",
        "manual_batch_refresh",
        *data,
        *warehouse_args,
        "--database",
        "building",
    ]
    main(refresh_args)
    write_tables(tmp_path / "data", silver_transactions=[txn("c", amount=5.0)])
    main(refresh_args)
    assert main(["roll-back-gold", *warehouse_args, "--database", "undoing"]) == 0
    statement = """
        SELECT concat(sum(real_spend_amount), '/', (SELECT count(*) FROM acceptance_gate))
        FROM monthly_cashflow
    """
    assert main(["sql", statement, *warehouse_args, "--database", "reading"]) == 0
    assert "2000.0/10" in capsys.readouterr().out


def test_enforced_gate_failure_returns_nonzero_exit_code(data, caplog):
    assert main(["run", "manual_batch_refresh", *data, "--enforce-gate"]) == 1
    assert "E1_unclassified_ratio_le_20pct" in caplog.text


def test_statement_ingest_reads_uploaded_files(spark, tmp_path, capsys):
    partition_dir = tmp_path / "csv" / "source_name=card_1" / "layout=card_c"
    partition_dir.mkdir(parents=True)
    # Synthetic statement data.
    (partition_dir / "january.csv").write_text("header\ncorner shop,2026/1/5,300\n")
    data_args = ["--data", str(tmp_path / "tables")]
    assert main(["upload", str(tmp_path / "csv"), *data_args]) == 0
    assert main(["run", "statement_csv_ingest", *data_args]) == 0
    assert "corner shop" in capsys.readouterr().out


def test_rolled_back_publication_is_listed_as_unused(tmp_path, data, capsys):
    warehouse_args = ["--warehouse", f"{tmp_path}/books", "--database", "taken_back"]
    main(["run", "gated_household_publish", *data, *warehouse_args])
    assert [main(["roll-back", *warehouse_args]) for _ in range(2)] == [0, 1]
    capsys.readouterr()
    assert main(["unused", *warehouse_args]) == 0
    (unused_path,) = capsys.readouterr().out.splitlines()
    assert "household_published" in unused_path


def test_unknown_policy_field_is_reported_in_error(tmp_path, capsys):
    policy_path = tmp_path / "policy.toml"
    policy_path.write_text("window_begin = 2026-01-01")
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "monthly_cashflow",
                "--data",
                str(tmp_path),
                "--policy",
                str(policy_path),
            ]
        )
    assert "window_begin" in capsys.readouterr().err
