"""Statement data quality checks: duplicate uploads, missing lines and unmatched ledger rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    conv,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    sequence,
    sha2,
    struct,
    substring,
    trunc,
    unix_date,
    when,
)

from hearthbook.functions.dates import month_number, to_year_month
from hearthbook.functions.measures import row_count, total
from hearthbook.functions.transactions import PRINTED_FIELDS
from hearthbook.operators.groups import BLOCK_SIZE, with_group_summary, with_previous
from hearthbook.operators.joins import null_safe_anti_join
from hearthbook.operators.statement_parsing import LAYOUTS_WITH_BALANCE
from hearthbook.sources.folders import materialize
from hearthbook.vocabulary import DEDUP_KEY, MONTH


def detect_reuploads(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Map each file to the earliest upload with the same account and content.

    Content is compared by XORing the first 240 bits of each line's SHA-256 hash. XOR is
    order-independent, so a file's lines never need to be collected into one partition.
    """
    hash_chunks = [
        bit_xor(conv(substring("line_hash", start, 15), 16, 10).cast("bigint"))
        for start in range(1, 60, 15)
    ]
    fingerprints = (
        lines.distinct()
        .withColumn("line_hash", sha2(concat_ws(":", "line_no", "line_text"), 256))
        .groupBy("file_id")
        .agg(array(row_count(), *hash_chunks).alias("content"))
    )
    uploads = files.join(fingerprints, "file_id", "left").withColumn(
        "content", coalesce("content", lit([0]))
    )
    aggregations = {
        "original_file_id": min_by("file_id", struct("uploaded_at", "file_id")),
        "copy_count": row_count(),
    }
    return with_group_summary(
        uploads, ["source_name", "content"], "file_id", aggregations
    ).selectExpr(
        "file_id",
        "original_file_id",
        "file_id != original_file_id AS is_reupload",
        "copy_count",
        "content[0] AS line_count",
    )


def find_balance_mismatches(
    accepted: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return lines whose balance differs from the previous balance plus the amounts since.

    Lines that share the same previous balance form a segment in which only the last line has a
    balance of its own, so the check is a simple aggregation per segment.
    """
    lines = accepted.filter(col("layout").isin(LAYOUTS_WITH_BALANCE))
    has_balance = isnotnull("balance")
    opening = when(has_balance, struct("line_no", "balance"))
    closing = when(has_balance, struct("line_no", "source_name", "txn_date", "balance"))
    return (
        with_previous(lines, ["file_id"], "line_no", opening, block_size)
        .groupBy("file_id", col("previous.line_no").alias("previous_line_no"))
        .agg(
            F.max(closing).alias("closing"),
            (F.max("previous.balance") + F.sum("amount")).alias("expected_balance"),
        )
        .filter("closing.balance != expected_balance")
        .selectExpr(
            "file_id",
            "closing.line_no",
            "closing.source_name",
            "closing.txn_date",
            "previous_line_no",
            "closing.balance",
            "expected_balance",
            "closing.balance - expected_balance AS missing_amount",
        )
    )


def compute_monthly_balances(accepted: DataFrame) -> DataFrame:
    """Compute monthly opening and closing balances per bank account, and any gap between months.

    The opening balance comes from the file that starts earliest and the closing balance from the
    one that ends latest. Ties are broken by having a balance, then most lines, then highest file ID.
    If a file's first or last lines have no balance, it is derived from the nearest line with one.
    """
    group_keys = ["source_name", MONTH, "file_id"]
    line_no = col("line_no")
    reported_balance = when(isnotnull("balance"), struct("line_no", "balance"))
    lines = accepted.filter(col("layout").isin(LAYOUTS_WITH_BALANCE)).withColumn(
        MONTH, to_year_month(col("txn_date"))
    )
    boundary_balances = {
        "first": F.min(reported_balance),
        "last": F.max(reported_balance),
    }
    opening = F.max("first.balance") - total(
        "amount", where=line_no <= col("first.line_no")
    )
    closing = F.max("last.balance") + total(
        "amount", where=line_no > col("last.line_no")
    )
    file_balances = (
        with_group_summary(lines, group_keys, "line_no", boundary_balances)
        .groupBy(*group_keys)
        .agg(
            opening.alias("opening_balance"),
            closing.alias("closing_balance"),
            (-unix_date(F.min("txn_date"))).alias("earliness"),
            F.max("txn_date").alias("last_day"),
            row_count().alias("line_count"),
        )
    )

    def select_balance(balance_col: str, order_col: str) -> Column:
        sort_key = struct(order_col, isnotnull(balance_col), "line_count", "file_id")
        return max_by(balance_col, sort_key).alias(balance_col)

    month_window = Window.partitionBy("source_name").orderBy(month_number(MONTH))
    previous_closing = F.max("closing_balance").over(month_window.rangeBetween(-1, -1))
    return (
        file_balances.groupBy("source_name", MONTH)
        .agg(
            row_count().alias("file_count"),
            select_balance("opening_balance", "earliness"),
            select_balance("closing_balance", "last_day"),
        )
        .withColumn("unexplained_amount", col("opening_balance") - previous_closing)
    )


def find_unmatched_ledger_rows(ledger: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return ledger rows with no matching statement line, on dates the account's statements cover.

    Within each month, a file covers the dates from its earliest to its latest transaction.
    """
    date_ranges = accepted.groupBy(
        "source_name", "file_id", trunc("txn_date", "month")
    ).agg(sequence(F.min("txn_date"), F.max("txn_date")).alias("days"))
    covered_dates = date_ranges.select(
        "source_name", explode("days").alias("txn_date")
    ).distinct()
    # Materialize so Spark can broadcast the dates if they are few, or else split a skewed account.
    covered_rows = ledger.join(
        materialize(covered_dates), ["source_name", "txn_date"], "left_semi"
    )
    lines = accepted.withColumn("amount_abs", F.abs("amount"))
    unmatched = null_safe_anti_join(covered_rows, lines, PRINTED_FIELDS)
    return unmatched.select(DEDUP_KEY, *PRINTED_FIELDS, "transaction_kind")
