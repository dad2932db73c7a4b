"""Data quality checks on raw Silver: invalid values and rows rejected before the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from hearthbook.functions.dates import to_year_month, read_date
from hearthbook.functions.measures import alias_columns, row_count, share, sums, total
from hearthbook.functions.transactions import has_id, is_inflow_expense
from hearthbook.operators.groups import union_by_name
from hearthbook.policy import DEFAULT_POLICY, Policy
from hearthbook.vocabulary import DIRECTIONS, KINDS, MONTH, OWNER_SCOPES, SOURCE_TYPES


def count_violations(
    silver: DataFrame, accounts: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count the rows and accounts that fail each validity or referential integrity check.

    Silver is scanned once and aggregated by account and run before joining the reference tables.
    """
    validity_checks = {
        "kind": col("transaction_kind").isin(*KINDS),
        "direction": lower("direction").isin(*DIRECTIONS),
        "source_type": lower("source_type").isin(*SOURCE_TYPES),
        "owner_scope": col("owner_scope").isin(*OWNER_SCOPES),
        "amount": isnotnull("amount"),
        "txn_date": isnotnull(read_date("txn_date")),
    }
    valid_counts = {
        f"good_{name}": count_if(condition)
        for name, condition in validity_checks.items()
    }
    counts_by_account = (
        silver.groupBy("source_name", "run_id")
        .agg(*alias_columns(rows=row_count(), **valid_counts))
        .join(runs.selectExpr("run_id", "true AS known_run"), "run_id", "left")
        .groupBy("source_name")
        .agg(
            *sums(["rows", *valid_counts]),
            total("rows", col("known_run")).alias("good_run_id"),
        )
        .join(
            accounts.selectExpr("source_name", "true AS known_account"),
            "source_name",
            "left",
        )
        .withColumn(
            "good_source_name", when(col("known_account"), col("rows")).otherwise(0)
        )
    )

    def summarize_check(name: str) -> Column:
        violation_count = col("rows") - col(f"good_{name}")
        return struct(
            lit(name).alias("check_name"),
            total(violation_count).alias("row_count"),
            count(when(violation_count > 0, col("source_name"))).alias("source_count"),
            share(F.sum(violation_count), F.sum("rows")).alias("row_share"),
        )

    check_results = array(
        *map(summarize_check, [*validity_checks, "source_name", "run_id"])
    )
    return counts_by_account.agg(check_results.alias("findings")).select(
        inline("findings")
    )


def summarize_run_quality(
    silver: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count known data quality issues per ingestion run. Supports batch and streaming input."""
    return (
        silver.withColumn("day", read_date("txn_date"))
        .fillna({"run_id": "missing"})
        .groupBy("run_id")
        .agg(
            row_count().alias("row_count"),
            count_if(isnull("day")).alias("bad_date_count"),
            count_if(col("day") < policy.window_start).alias("before_window_count"),
            count_if(~has_id()).alias("no_id_count"),
            count_if(is_inflow_expense()).alias("inflow_expense_count"),
            count_if("needs_review_flag").alias("flagged_count"),
        )
    )


def undated(silver: DataFrame) -> DataFrame:
    """Return the full Silver rows whose date is missing or unparseable, with the reason."""
    return silver.filter(isnull(read_date("txn_date"))).withColumn(
        "reason", _date_reject_reason()
    )


def scope_reject_counts(
    silver: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the row count and total amount dropped by the typed stage, per run and reason."""
    is_before_window = read_date("txn_date") < policy.window_start
    reason = when(is_before_window, "before_window").otherwise(_date_reject_reason())
    return (
        silver.filter(~is_before_window.eqNullSafe(False))
        .fillna({"run_id": "missing"})
        .groupBy("run_id", reason.alias("reason"))
        .agg(row_count().alias("row_count"), total(F.abs("amount")).alias("amount"))
    )


def compare_month_ranges(silver: DataFrame, cashflow: DataFrame) -> DataFrame:
    """Return the first and last month in Gold alongside those in Silver."""
    txn_dates = silver.select(read_date("txn_date").alias("day"))
    date_range = txn_dates.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    return union_by_name([cashflow.select(MONTH), date_range]).agg(
        F.min(MONTH).alias("min_month"),
        F.max(MONTH).alias("max_month"),
        count(MONTH).alias("month_count"),
        to_year_month(F.min("first_day")).alias("silver_min_month"),
        to_year_month(F.max("last_day")).alias("silver_max_month"),
    )


def _date_reject_reason() -> Column:
    return when(isnull("txn_date"), "missing_date").otherwise("unreadable_date")
