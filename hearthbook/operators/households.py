"""Household-level reports.

Rows are pre-aggregated per account before the join to the account dimension, so a high-volume
account contributes only a few rows to that join. Windows run over days or months, never over
transactions, so the date range bounds the size of each household's window partition.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    day,
    every,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    median,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from hearthbook.functions.dates import month_number, to_year_month
from hearthbook.functions.measures import alias_columns, row_count, share, sums, total
from hearthbook.functions.reuse import built_once
from hearthbook.functions.transactions import is_complete, is_kind, is_outflow, payee
from hearthbook.operators.groups import top_n_per_group
from hearthbook.sources.splits import scale_shuffle_partitions
from hearthbook.vocabulary import HOUSEHOLD, DEDUP_KEY, MONTH

_REPORT_AMOUNT_COLUMNS = (
    "income_amount",
    "real_spend_amount",
    "family_spend",
    "personal_spend",
)
_REPORT_COUNT_COLUMNS = ("txn_count", "review_count", "incomplete_count")


@built_once
def income() -> Column:
    """Return an aggregate expression that sums income over ledger rows."""
    return total(where=is_kind("income"))


@built_once
def spend() -> Column:
    """Return an aggregate expression that sums real spend over ledger rows."""
    return total(where=col("is_spend_target"))


def with_household(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add each row's household, dropping rows with a null or unregistered account."""
    return df.join(accounts.select("source_name", HOUSEHOLD), "source_name")


def aggregate_by_account(
    df: DataFrame,
    accounts: DataFrame,
    keys: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate by registered account and ``keys``, then add each account's household."""
    return with_household(
        df.groupBy("source_name", *keys).agg(*alias_columns(**measures)), accounts
    )


def aggregate_by_household(
    df: DataFrame,
    accounts: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate by household and ``keys``. The measures must be additive."""
    per_account = aggregate_by_account(df, accounts, keys, measures)
    return scale_shuffle_partitions(
        per_account.groupBy(HOUSEHOLD, *keys).agg(*sums(measures))
    )


def find_restatements(
    old: DataFrame, new: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Find the cashflow months that were inserted, deleted or changed by at least ``tolerance``."""

    def nest_amounts(name: str, cashflow: DataFrame) -> DataFrame:
        amounts = expr("struct(income_amount AS income, real_spend_amount AS spend)")
        return cashflow.select(HOUSEHOLD, MONTH, amounts.alias(name))

    max_change = expr(
        "greatest(abs(new.income - old.income), abs(new.spend - old.spend))"
    )
    action = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(max_change >= tolerance, "update")
    )
    fields = product(("old", "new"), ("income", "spend"))
    return (
        nest_amounts("old", old)
        .join(nest_amounts("new", new), [HOUSEHOLD, MONTH], "full")
        .withColumn("action", action)
        .filter("action IS NOT NULL")
        .selectExpr(
            HOUSEHOLD, MONTH, "action", *(f"double({s}.{f}) {s}_{f}" for s, f in fields)
        )
    )


def monthly_cashflow(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute monthly income, spend, net cashflow, and total and flagged transaction counts."""
    amounts = {"income_amount": income(), "real_spend_amount": spend()}
    counts = {"txn_count": row_count(), "review_count": count_if("needs_review_flag")}
    return aggregate_by_household(
        ledger, accounts, [MONTH], amounts | counts
    ).selectExpr(
        HOUSEHOLD,
        MONTH,
        *amounts,
        "income_amount - real_spend_amount AS net_cashflow",
        *counts,
    )


def build_monthly_report(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build the monthly report: spend by owner, savings, top category and open issue counts."""
    return build_report_from_totals(
        aggregate_by_account(ledger, accounts, report_keys(), report_measures())
    )


def report_keys() -> list[Column | str]:
    """Return the grouping keys for the monthly report."""
    return [
        MONTH,
        when(col("is_spend_target"), col("category_lv1")).alias("spend_category"),
    ]


@built_once
def report_measures() -> dict[str, Column]:
    """Return the aggregate expressions for the monthly report."""
    spend_owner = when(col("is_spend_target"), col("owner_scope"))
    return {
        "income_amount": income(),
        "real_spend_amount": spend(),
        "family_spend": total(where=spend_owner == "family"),
        "personal_spend": total(where=spend_owner == "personal"),
        "txn_count": row_count(),
        "review_count": count_if("needs_review_flag"),
        "incomplete_count": count_if(~is_complete()),
    }


def build_report_from_totals(totals: DataFrame) -> DataFrame:
    """Build the monthly report from ``report_measures`` at the ``report_keys`` grain or finer."""
    category = col("spend_category")
    sort_key = struct(-col("real_spend_amount"), category)
    top_category = min_by(category, when(category.isNotNull(), sort_key))
    return scale_shuffle_partitions(
        totals.groupBy(HOUSEHOLD, MONTH, "spend_category")
        .agg(*sums(_REPORT_AMOUNT_COLUMNS + _REPORT_COUNT_COLUMNS))
        .groupBy(HOUSEHOLD, MONTH)
        .agg(
            *sums(_REPORT_AMOUNT_COLUMNS),
            (F.sum("income_amount") - F.sum("real_spend_amount")).alias(
                "estimated_savings"
            ),
            top_category.alias("top_category"),
            *sums(_REPORT_COUNT_COLUMNS),
        )
    )


def compute_outflow_breakdown(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Break down total monthly outflow into real spend and non-spend transaction kinds."""
    kinds = (
        "card_payment",
        "internal_transfer",
        "investment",
        "emoney_transfer",
        "fee",
    )
    is_known_outflow = col("is_spend_target") | col("transaction_kind").isin(*kinds)
    measures = {
        "raw_outflow": total(),
        "real_spend": spend(),
        **{kind: total(where=is_kind(kind)) for kind in kinds},
        "other_outflow": total(where=~is_known_outflow.eqNullSafe(True)),
    }
    return aggregate_by_household(
        ledger.filter(is_outflow()), accounts, [MONTH], measures
    )


def compute_savings_trend(cashflow: DataFrame) -> DataFrame:
    """Compute cumulative savings and monthly spend trends. Missing months are not filled in."""
    window = Window.partitionBy(HOUSEHOLD).orderBy("month_no")
    prev_month_spend = F.max("real_spend_amount").over(window.rangeBetween(-1, -1))
    trend = cashflow.withColumn("month_no", month_number(MONTH)).select(
        HOUSEHOLD,
        MONTH,
        col("net_cashflow").alias("estimated_savings"),
        "real_spend_amount",
        F.sum("net_cashflow").over(window).alias("cumulative_savings"),
        try_divide("net_cashflow", "income_amount").alias("savings_rate"),
        (col("real_spend_amount") - prev_month_spend).alias("spend_change"),
        avg("real_spend_amount")
        .over(window.rangeBetween(-2, 0))
        .alias("spend_3m_average"),
    )
    return scale_shuffle_partitions(trend)


def month_to_date(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute daily and month-to-date spend, and the previous month's spend up to the same day."""
    daily_spend = aggregate_by_household(
        ledger.filter("is_spend_target"), accounts, ["txn_date"], {"day_spend": total()}
    )
    # Months are 100 positions apart, so a 30-position lookback never reaches another month, and
    # the same day of the previous month is at offset -100, whether or not that date exists.
    position = (year("txn_date") * 12 + F.month("txn_date")) * 100 + day("txn_date")
    window = Window.partitionBy(HOUSEHOLD).orderBy("position")

    def sum_mtd_spend(offset: int) -> Column:
        return zeroifnull(
            F.sum("day_spend").over(window.rangeBetween(offset - 30, offset))
        )

    mtd_cols = {
        "month_to_date": sum_mtd_spend(0),
        "previous_month_to_date": sum_mtd_spend(-100),
    }
    return (
        daily_spend.withColumn("position", position)
        .withColumns(mtd_cols)
        .drop("position")
    )


def find_top_payees(
    ledger: DataFrame, accounts: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top payees by spend for each household and month."""
    per_account = aggregate_by_account(
        ledger.filter("is_spend_target"),
        accounts,
        [MONTH, coalesce(payee(), lit("unknown")).alias("payee")],
        {"spend": total(), "purchases": row_count()},
    )
    measures = {"spend_amount": F.sum("spend"), "txn_count": F.sum("purchases")}
    ranked = top_n_per_group(
        per_account, [HOUSEHOLD, MONTH], "payee", measures, limit
    ).select(
        HOUSEHOLD,
        MONTH,
        col("rank").alias("payee_rank"),
        "payee",
        *measures,
        share("spend_amount", "group_total").alias("spend_share"),
    )
    return scale_shuffle_partitions(ranked)


def compute_account_coverage(
    ledger: DataFrame, accounts: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Report data completeness for each account and each month in which it was open."""
    first, last = (lit(month.replace(day=1)) for month in (first_month, last_month))
    open_months = (
        accounts.withColumn(
            "start", explode(sequence(first, last, expr("INTERVAL 1 MONTH")))
        )
        .filter("(opened_on > last_day(start) OR closed_on < start) IS NOT TRUE")
        .select("source_name", to_year_month(col("start")).alias(MONTH), HOUSEHOLD)
    )
    monthly_stats = ledger.groupBy("source_name", MONTH).agg(
        row_count().alias("row_count"),
        F.max("txn_date").alias("last_txn_date"),
        when(every(is_complete()), "complete").otherwise("incomplete").alias("status"),
    )
    coverage = open_months.join(monthly_stats, ["source_name", MONTH], "left")
    return coverage.fillna({"row_count": 0, "status": "missing"})


def find_outlier_months(
    ledger: DataFrame, accounts: DataFrame, min_months: int = 5, min_score: float = 5
) -> DataFrame:
    """Find each household's high-spend outlier months using the median absolute deviation."""
    expense = when(
        col("is_spend_target") & isnotnull("amount_abs"),
        struct((-col("amount_abs")).alias("largest_first"), DEDUP_KEY, "amount_abs"),
    )
    measures = {"real_spend_amount": spend(), "largest": F.min(expense)}
    window = Window.partitionBy(HOUSEHOLD)
    excess = col("real_spend_amount") - col("median_spend")
    deviation = col("deviation")
    return scale_shuffle_partitions(
        aggregate_by_account(ledger, accounts, [MONTH], measures)
        .groupBy(HOUSEHOLD, MONTH)
        .agg(*sums(["real_spend_amount"]), F.min("largest").alias("largest"))
        .withColumn("month_count", row_count().over(window))
        .withColumn("median_spend", median("real_spend_amount").over(window))
        .withColumn("deviation", median(F.abs(excess)).over(window))
        .filter(col("month_count") >= min_months)
        .filter((deviation > 0) & (excess > deviation * min_score))
        .select(
            HOUSEHOLD,
            MONTH,
            "real_spend_amount",
            "median_spend",
            "deviation",
            (excess / deviation).alias("score"),
            col("largest")[DEDUP_KEY].alias("largest_key"),
            col("largest.amount_abs").alias("largest_amount"),
        )
    )
