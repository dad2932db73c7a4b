"""CSV statement layouts and line parsing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    trim,
    when,
    zeroifnull,
)

from hearthbook.functions import csv_fields
from hearthbook.functions.choices import map_lookup
from hearthbook.functions.reuse import built_once
from hearthbook.operators.joins import join_dimension
from hearthbook.sources import schemas

LINE_KEY = ["file_id", "line_no"]
ACCEPTED_COLUMNS = (
    *LINE_KEY,
    "source_name",
    "layout",
    "txn_date",
    "amount",
    "balance",
    "merchant_raw",
    "description_raw",
)
REJECTED_COLUMNS = (*LINE_KEY, "source_name", "reason", "line_text")
OUTCOMES = ("skipped", "accepted", "rejected")


@dataclass(frozen=True)
class Layout:
    """A CSV layout: the account type that exports it and its ordered field names."""

    source_type: str
    fields: tuple[str, ...]


LAYOUTS = {
    "bank_a": Layout(
        "bank", ("day", "money_out", "money_in", "description", "balance")
    ),
    "bank_b": Layout(
        "bank", ("day", "money_in", "money_out", "description", "balance")
    ),
    "card_a": Layout("card", ("day", "merchant", "description", "money_out")),
    "card_b": Layout("card", ("day", "merchant", "money_out", "description")),
    "card_c": Layout("card", ("merchant", "day", "money_out")),
}
LAYOUTS_WITH_BALANCE = [
    name for name, layout in LAYOUTS.items() if "balance" in layout.fields
]


def parse_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse each line using its file's layout and set ``outcome`` to skipped, accepted or rejected.

    Duplicate input rows are dropped. All layouts are parsed in a single pass and each line
    independently, so files of any size are distributed across the cluster. Materialize the result
    before filtering it, or Spark will re-evaluate the parsing expressions in the filter.
    """
    layouts = files.select("file_id", "source_name", "layout")
    return (
        join_dimension(lines.distinct(), layouts, "file_id", "left", counted=lines)
        .withColumn("fields", csv_fields.split_record(col("line_text")))
        .withColumns(_fields_by_name())
        .withColumns(_unquoted_fields())
        .withColumns(_typed_values())
        .withColumn("reason", _reject_reason())
        .withColumns(_result_columns())
        .selectExpr(*schemas.PARSED_LINES.names)
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed lines with typed columns."""
    return parsed.filter("outcome = 'accepted'").selectExpr(*ACCEPTED_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their raw text and rejection reason."""
    return parsed.filter("outcome = 'rejected'").selectExpr(*REJECTED_COLUMNS)


@built_once
def _fields_by_name() -> dict[str, Column]:
    positions: dict[str, dict[str, int]] = {}
    for name, layout in LAYOUTS.items():
        for position, field in enumerate(layout.fields):
            positions.setdefault(field, {})[name] = position
    return {
        field: get("fields", map_lookup("layout", by_layout))
        for field, by_layout in positions.items()
    }


@built_once
def _unquoted_fields() -> dict[str, Column]:
    return {field: csv_fields.unquote(col(field)) for field in _fields_by_name()}


@built_once
def _typed_values() -> dict[str, Column]:
    return {
        "txn_date": csv_fields.parse_date(col("day")),
        "amount_in": csv_fields.parse_integer(col("money_in")),
        "amount_out": csv_fields.parse_integer(col("money_out")),
        "balance": csv_fields.parse_integer(col("balance")),
        "merchant_raw": nullif("merchant", lit("")),
        "description_raw": nullif("description", lit("")),
        "skipped": (col("line_no") == 1) | (trim("line_text") == ""),
    }


@built_once
def _reject_reason() -> Column:
    field_count = map_lookup(
        "layout", {name: len(layout.fields) for name, layout in LAYOUTS.items()}
    )
    is_complete = csv_fields.is_complete_record(col("fields"), col("line_text"))
    invalid_amount_in = isnull("amount_in") & (trim("money_in") != "")
    invalid_amount_out = isnull("amount_out") & (trim("money_out") != "")
    no_amount = isnull("amount_in") & isnull("amount_out")
    return (
        when(col("skipped"), None)
        .when(isnull(field_count), "unknown_layout")
        .when((size("fields") != field_count) | ~is_complete, "malformed")
        .when(isnull("txn_date"), "bad_date")
        .when(no_amount | invalid_amount_in | invalid_amount_out, "bad_amount")
    )


@built_once
def _result_columns() -> dict[str, Column]:
    is_rejected = isnotnull("reason")
    outcome = when(col("skipped"), "skipped").when(is_rejected, "rejected")
    return {
        # Subtract from zero so that "-0" in the input does not become negative zero.
        "amount": 0 - zeroifnull("amount_out") + zeroifnull("amount_in"),
        "line_text": when(is_rejected, col("line_text")),
        "outcome": outcome.otherwise("accepted"),
    }
