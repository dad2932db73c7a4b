"""Build small input tables from plain dictionaries. All accounts and purchases are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hearthbook.operators import canonical
from hearthbook.sources.schemas import INPUT_SCHEMAS


def txn(txn_id: str | None = None, **columns) -> dict:
    """Build a Silver row for a 1,000 yen card purchase. ``columns`` overrides the defaults."""
    return {
        "txn_id": txn_id,
        "source_name": "card_1",
        "source_type": "card",
        "merchant_raw": "shop",
        "transaction_kind": "expense",
        "direction": "outflow",
        "owner_scope": "personal",
        "data_completeness_status": "complete",
        "needs_review_flag": False,
        "is_spend_target": True,
        "run_id": "run_1",
        "txn_date": "2025-10-10",
        "amount": 1000.0,
        **columns,
    }


def bank_txn(txn_id: str | None = None, **columns) -> dict:
    """Build a Silver row for a bank account."""
    bank_defaults = {
        "source_name": "bank_1",
        "source_type": "bank",
        "merchant_raw": None,
    }
    return txn(txn_id, **bank_defaults | columns)


def flagged_txn(txn_id: str, **columns) -> dict:
    """Build a flagged Silver row that stays in the review queue."""
    return txn(
        txn_id, needs_review_flag=True, review_reason="merchant_unclear", **columns
    )


def account(source_name: str, household_id: int = 1, **columns) -> dict:
    """Build an account row, deriving its source type from the prefix of its name."""
    keys = {"source_name": source_name, "household_id": household_id}
    return {**keys, "source_type": source_name[:4], **columns}


def ingest_run(run_id: str, started_at: datetime, status: str = "succeeded") -> dict:
    """Build a row for the ingest run log."""
    return {"run_id": run_id, "started_at": started_at, "status": status}


def upload(
    file_id: int, layout: str = "bank_a", source_name: str = "bank_1", day: int = 1
) -> dict:
    """Build a row for a statement file uploaded on the given day of February 2026."""
    return {
        "file_id": file_id,
        "source_name": source_name,
        "layout": layout,
        "file_name": "statement.csv",
        "uploaded_at": datetime(2026, 2, day),
    }


def make_statement_lines(file_id: int, *lines: str) -> list[dict]:
    """Build the numbered lines of a statement file, preceded by a header line."""
    numbered_lines = enumerate(["header", *lines], start=1)
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]


def decision(
    decision_id: int, txn_id: str | None, kind: str | None, day: int = 1, **columns
) -> dict:
    """Build a row for a review decision made on the given day of December 2025."""
    return {
        "decision_id": decision_id,
        "txn_id": txn_id,
        "decided_at": datetime(2025, 12, day),
        "decided_kind": kind,
        **columns,
    }


def make_input_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the input table's schema. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), INPUT_SCHEMAS[table])


def make_silver(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_input_df(spark, "silver_transactions", rows)


def make_ledger(spark: SparkSession, *rows: dict) -> DataFrame:
    return canonical.build_ledger(make_silver(spark, *rows))


def write_tables(folder: Path, files: int = 1, **tables: list[dict]) -> str:
    """Append rows to the folder's input tables as new files. Missing tables are created empty."""
    for table in INPUT_SCHEMAS:
        location = folder / f"{table}.parquet"
        if table in tables or not location.exists():
            location.mkdir(parents=True, exist_ok=True)
            for part in range(files):
                path = location / f"part-{len(list(location.iterdir())):03d}.parquet"
                # Write to a hidden file first, so that a running stream never sees a partial file.
                pq.write_table(
                    _to_arrow_table(table, tables.get(table, [])[part::files]),
                    location / "_new",
                )
                (location / "_new").rename(path)
    return str(folder)


def _to_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), schema=to_arrow_schema(INPUT_SCHEMAS[table])
    )
