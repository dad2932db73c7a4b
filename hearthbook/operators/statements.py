"""Transform statement lines into Silver rows and compute per-file ingestion metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from hearthbook.functions.choices import map_lookup
from hearthbook.functions.dates import may_be_from, to_year_month, read_date
from hearthbook.functions.measures import total
from hearthbook.functions.rules import kind_by_wording
from hearthbook.functions.transactions import PRINTED_FIELDS, is_kind
from hearthbook.operators.groups import first_per_group, union_by_name
from hearthbook.operators.joins import join_dimension, null_safe_anti_join
from hearthbook.operators.statement_parsing import LAYOUTS, LINE_KEY, OUTCOMES
from hearthbook.sources.schemas import SILVER


def normalize(accepted: DataFrame, accounts: DataFrame) -> DataFrame:
    """Map accepted lines to the unified transaction model, deriving direction, kind and flags."""
    source_type = map_lookup(
        "layout", {name: layout.source_type for name, layout in LAYOUTS.items()}
    )
    is_inflow = col("amount") > 0
    card_kind = when(is_inflow, "refund").otherwise("expense")
    bank_kind = coalesce(
        kind_by_wording(), when(is_inflow, "income").otherwise("expense")
    )
    flags = {
        "is_spend_target": is_kind("expense"),
        "needs_review_flag": is_kind("emoney_transfer"),
        "review_reason": when(is_kind("emoney_transfer"), "emoney_ambiguous"),
    }
    account_dim = accounts.select("source_name", "owner_scope", "funding_account")
    return (
        join_dimension(accepted, account_dim, "source_name", "left")
        .select(
            *LINE_KEY,
            "source_name",
            source_type.alias("source_type"),
            "owner_scope",
            "funding_account",
            "txn_date",
            "amount",
            when(is_inflow, "inflow").otherwise("outflow").alias("direction"),
            "merchant_raw",
            "description_raw",
            when(source_type == "card", card_kind)
            .otherwise(bank_kind)
            .alias("transaction_kind"),
        )
        .withColumns(flags)
    )


def to_silver_schema(normalized: DataFrame, run_id: str | None = None) -> DataFrame:
    """Conform rows to the 21-column Silver schema, with nulls for fields that statements lack."""
    string_columns = {
        "txn_date": col("txn_date").cast("string"),
        "run_id": lit(run_id).cast("string"),
    }
    return normalized.withColumns(string_columns).to(SILVER)


def find_new_lines(normalized: DataFrame, silver: DataFrame) -> DataFrame:
    """Return lines with no matching Silver row. Earlier months of Silver are not scanned."""
    (first_month,) = normalized.agg(to_year_month(F.min("txn_date"))).first()
    amount_abs = F.abs("amount")
    recent = silver.filter(may_be_from("txn_date", first_month or "9999-12"))
    existing = recent.withColumns(
        {"txn_date": read_date("txn_date"), "amount_abs": amount_abs}
    )
    return null_safe_anti_join(
        normalized.withColumn("amount_abs", amount_abs), existing, PRINTED_FIELDS
    )


def keep_latest_uploads(new_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Deduplicate new lines, keeping the most recently uploaded line for each transaction."""
    timestamped = join_dimension(
        new_lines, files.select("file_id", "uploaded_at"), "file_id", "inner"
    )
    return first_per_group(
        timestamped, PRINTED_FIELDS, [desc(name) for name in ["uploaded_at", *LINE_KEY]]
    )


def summarize_merge(
    files: DataFrame, accepted: DataFrame, new_lines: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Count each file's lines that were already in Silver, inserted, or dropped as duplicates."""
    flagged_dfs = [
        files.select("file_id"),
        accepted.selectExpr("file_id", "true AS is_accepted"),
        new_lines.selectExpr("file_id", "true AS is_unknown"),
        inserted.selectExpr("file_id", "true AS is_inserted", "amount_abs"),
    ]
    return (
        union_by_name(flagged_dfs)
        .groupBy("file_id")
        .agg(
            (count("is_accepted") - count("is_unknown")).alias("known_count"),
            count("is_inserted").alias("inserted_count"),
            (count("is_unknown") - count("is_inserted")).alias("repeated_count"),
            total().alias("inserted_amount"),
        )
    )


def summarize_lines(parsed: DataFrame) -> DataFrame:
    """Return per-file line counts by outcome, and the net amount and date range of accepted lines."""
    outcome = col("outcome")
    accepted_date = when(outcome == "accepted", col("txn_date"))
    return parsed.groupBy("file_id").agg(
        *(count_if(outcome == name).alias(f"{name}_count") for name in OUTCOMES),
        total("amount", where=outcome == "accepted").alias("net_amount"),
        F.min(accepted_date).alias("first_date"),
        F.max(accepted_date).alias("last_date"),
    )
