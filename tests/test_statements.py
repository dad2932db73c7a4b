"""Tests for parsing CSV statements and merging them into Silver.

The input lines are synthetic, and many are deliberately invalid.
"""

import csv
import io
from datetime import date
from random import Random

import pytest

from hearthbook.operators import statement_checks
from hearthbook.operators.statement_parsing import parse_lines
from hearthbook.plans.books import JobConfig
from hearthbook.plans.statements import queries
from hearthbook.plans.statements.bronze import LineStore
from hearthbook.sources.schemas import SILVER
from tests.builders import (
    account,
    bank_txn,
    make_input_df,
    make_statement_lines,
    upload,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_rows
from tests.stops import run_with_crashes


def parse_texts(spark, layout: str, texts, *columns: str) -> list[tuple]:
    """Parse each text as a line in ``layout`` and return the requested columns in line order."""
    lines = make_input_df(spark, "statement_lines", make_statement_lines(1, *texts))
    result = parse_lines(
        lines, make_input_df(spark, "statement_files", [upload(1, layout)])
    )
    return [row[1:] for row in collect_rows(result, "line_no", *columns)[1:]]


@pytest.mark.parametrize(
    ("layout", "text", "expected"),
    [
        ("bank_a", '2026/1/5,"1,200",,rent," 3,000 "', (-1200, 3000, None, "rent")),
        ("bank_b", " 2026/01/05 ,1200,200,pay,n/a", (1000, None, None, "pay")),
        ("card_a", '"20260105", shop ,,-80', (80, None, " shop ", None)),
        ("card_b", '20260105,"a,""b""",5,x', (-5, None, 'a,"b"', "x")),
        ("card_c", '"",2026/1/05,007', (-7, None, None, None)),
    ],
)
def test_parses_each_layout(spark, layout, text, expected):
    columns = (
        "outcome",
        "txn_date",
        "amount",
        "balance",
        "merchant_raw",
        "description_raw",
    )
    assert parse_texts(spark, layout, [text], *columns) == [
        ("accepted", date(2026, 1, 5), *expected)
    ]


def test_rejection_reason_is_first_validation_failure(spark):
    reasons = {
        "   ": None,
        "\t": "malformed",
        "2026/1/5,1,,x": "malformed",
        "2026/1/5,1,,x,1,": "malformed",
        '2026/1/5,1,,"x,1': "malformed",
        '2026/1/5,1,,x"y,1': "malformed",
        '2026/1/5, "1",,x,1': "malformed",
        '2026/1/5,1,,x,1,"': "malformed",
        "合計,x,,,": "bad_date",
        "2026-01-05,1,,x,1": "bad_date",
        "2026/2/29,1,,x,1": "bad_date",
        "2026/1/5,, ,x,1": "bad_amount",
        '2026/1/5,"12,34",,x,1': "bad_amount",
        "2026/1/5,1.5,,x,1": "bad_amount",
        "2026/1/5,+1,,x,1": "bad_amount",
        "2026/1/5,1,１,x,1": "bad_amount",
    }
    assert parse_texts(spark, "bank_a", reasons, "reason") == [
        (reason,) for reason in reasons.values()
    ]
    assert parse_texts(spark, "BANK_A", ["x", ""], "reason") == [
        ("unknown_layout",),
        (None,),
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark):
    rng = Random(5)
    texts = [
        "".join(rng.choices('a,," \n\\店😀', k=rng.randint(1, 12))) for _ in range(300)
    ]
    texts.append('"長,' * 50_000)

    def to_csv_line(text: str) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            ["20260105", text, text[::-1], "1,000"]
        )
        return buffer.getvalue().removesuffix("\r\n")

    lines = map(to_csv_line, texts)
    actual = parse_texts(
        spark, "card_a", lines, "merchant_raw", "description_raw", "amount"
    )
    assert actual == [(text, text[::-1], -1000) for text in texts]


@pytest.mark.parametrize("block_size", [1, 4])
def test_balances_carry_across_block_boundaries(spark, messy_dir, block_size):
    accepted = queries.statement_csv_ingest(spark, messy_dir)
    mismatches = statement_checks.find_balance_mismatches(accepted, block_size)
    assert_matches_sql(mismatches, "statement_balance_breaks", messy_dir)


def test_reingestion_adds_only_new_lines(spark, tmp_path, kept):
    texts = ["2026/1/5,1,,x,1", "broken"]
    data_dir = write_tables(
        tmp_path,
        statement_files=[upload(1)],
        statement_lines=make_statement_lines(1, *texts),
    )
    queries.statement_csv_ingest(spark, data_dir, kept)
    write_tables(
        tmp_path, statement_lines=make_statement_lines(1, *texts, "2026/1/6,2,,y,1")
    )
    assert collect_rows(
        queries.statement_normalize(spark, data_dir, kept), "line_no"
    ) == [(2,), (4,)]
    assert collect_rows(kept.warehouse.read(LineStore.QUARANTINE)) == [
        (1, 3, "bank_1", "malformed", "broken")
    ]
    assert kept.warehouse.read(queries.STATEMENT_SILVER).schema == SILVER


@pytest.mark.parametrize(
    "stops", [[], [(1, True), (2, False), (1, True), (2, False), (1, True)]]
)
def test_lines_merge_into_silver_exactly_once_despite_crashes(
    spark, tmp_path, warehouse, stops
):
    texts = ["2026/1/5,1000,,known,1", "2026/1/6,20,,new,1"]
    data_dir = write_tables(
        tmp_path,
        silver_transactions=[
            bank_txn("a", txn_date="2026-1-5", description_raw="known")
        ]
        * 2,
        source_accounts=[account("bank_1", owner_scope="family")],
        statement_files=[upload(1, day=2), upload(2, day=1)],
        statement_lines=make_statement_lines(1, *texts)
        + make_statement_lines(2, *texts),
    )

    def run_merge(target_warehouse):
        return queries.statement_merge_into_silver(
            spark, data_dir, JobConfig(target_warehouse)
        )

    run_with_crashes(run_merge, warehouse, stops)
    assert collect_rows(run_merge(warehouse)) == [(1, 2, 0, 0, 0), (2, 2, 0, 0, 0)]
    silver = warehouse.read(queries.MERGED_SILVER)
    assert collect_rows(
        silver.selectExpr("txn_date", "amount", "owner_scope", "run_id > 'run_2'")
    ) == [
        ("2026-01-06", -20, "family", True),
        *[("2026-1-5", 1000, "personal", False)] * 2,
    ]


def test_cashflow_pipeline_recovers_from_crashes(spark, messy_dir, warehouse):
    def run_job(target_warehouse):
        return queries.statement_to_monthly_cashflow(
            spark, messy_dir, JobConfig(target_warehouse)
        )

    result = run_with_crashes(
        run_job, warehouse, stops=[(1, False), (1, True), (1, True), (2, False)]
    )
    assert_matches_sql(result, "statement_to_monthly_cashflow", messy_dir)
