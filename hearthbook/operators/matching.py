"""Match card bills to debits, outgoing to incoming transfers, and refunds to purchases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    isnotnull,
    last,
    some,
    struct,
    to_json,
    unix_date,
    when,
)

from hearthbook.functions.dates import month_number, to_year_month, read_date
from hearthbook.functions.measures import row_count, share, total
from hearthbook.functions.transactions import (
    is_bank,
    is_card,
    is_inflow,
    is_kind,
    is_outflow,
)
from hearthbook.operators.groups import union_by_name
from hearthbook.operators.households import aggregate_by_household
from hearthbook.operators.joins import join_dimension
from hearthbook.operators.pairing import pair_in_order
from hearthbook.sources.folders import materialize
from hearthbook.sources.splits import scale_shuffle_partitions
from hearthbook.vocabulary import HOUSEHOLD, DEDUP_KEY, MONTH

_YEAR_MONTH_PATTERN = r"\A\d{4}-(?:0[1-9]|1[0-2])\z"


def billed_amount() -> Column:
    """Return the amount a card row contributes to its bill, which is negative for refunds."""
    return when(is_inflow(), -col("amount_abs")).otherwise(col("amount_abs"))


def reconcile_settlements(ledger: DataFrame) -> DataFrame:
    """Reconcile billed card amounts against bank debits per bank account and due date."""
    is_usage = is_card()
    is_debit = is_bank() & is_kind("card_payment")
    settlement_keys = {
        "account_name": when(is_usage, col("funding_account")).when(
            is_debit, col("source_name")
        ),
        "due_date": when(is_usage, read_date("payment_due_date")).otherwise(
            col("txn_date")
        ),
    }
    status = (
        when(col("usage_count") == 0, "no_usage")
        .when(col("debit_count") == 0, "no_debit")
        .when(F.abs(col("billed_amount") - col("debited_amount")) < 1, "matched")
        .otherwise("mismatch")
    )
    return scale_shuffle_partitions(
        ledger.withColumns(settlement_keys)
        .filter("account_name IS NOT NULL AND due_date IS NOT NULL")
        .groupBy(*settlement_keys)
        .agg(
            count_if(is_usage).alias("usage_count"),
            total(billed_amount(), where=is_usage).alias("billed_amount"),
            count_if(~is_usage).alias("debit_count"),
            total(where=~is_usage).alias("debited_amount"),
        )
        .withColumn("status", status)
    )


def match_transfers(
    ledger: DataFrame, accounts: DataFrame, max_days: int = 3
) -> DataFrame:
    """Match each outgoing transfer to its incoming leg on another account in the same household."""
    is_leg = (
        is_kind("internal_transfer")
        & isnotnull("amount_abs")
        & (is_inflow() | is_outflow())
    )
    leg_columns = [DEDUP_KEY, "source_name", "direction", "txn_date", "amount_abs"]
    account_lookup = accounts.select("source_name", HOUSEHOLD)
    legs = materialize(
        join_dimension(
            ledger.filter(is_leg).select(leg_columns),
            account_lookup,
            "source_name",
            "inner",
        ).select(
            col(DEDUP_KEY).alias("leg"),
            concat_ws(" ", HOUSEHOLD, "amount_abs").alias("pool"),
            col("source_name").alias("account"),
            is_outflow().alias("seeks"),
            HOUSEHOLD,
            "txn_date",
            "amount_abs",
        )
    )
    pairs = pair_in_order(legs, max_days).toDF(
        "outflow_key", "inflow_key", "days_apart"
    )
    return (
        legs.filter("seeks")
        .select(col("leg").alias("outflow_key"), HOUSEHOLD, "txn_date", "amount_abs")
        .join(pairs, "outflow_key", "left")
    )


def match_refunds_to_purchases(ledger: DataFrame, max_days: int = 90) -> DataFrame:
    """Join each refund to the latest matching purchase up to ``max_days`` days earlier.

    This is an as-of join at daily grain. The window runs over one row per account, merchant,
    amount and day, regardless of transaction volume, and refunds are then joined to the result.
    """
    match_keys = ["source_name", "merchant_raw", "amount_abs"]
    is_purchase = col("is_spend_target")
    purchase = when(isnotnull(DEDUP_KEY), struct("txn_date", DEDUP_KEY))
    latest_purchase = last(purchase, ignorenulls=True).over(
        Window.partitionBy(*match_keys).orderBy("txn_date")
    )
    days_since_purchase = datediff("txn_date", "purchase.txn_date")
    purchase_by_day = (
        ledger.filter(is_purchase | is_kind("refund"))
        .groupBy(*match_keys, "txn_date")
        .agg(
            F.min(when(is_purchase, col(DEDUP_KEY))).alias(DEDUP_KEY),
            some(~is_purchase).alias("asked"),
        )
        .withColumn("purchase", latest_purchase)
        .filter(col("asked") & (days_since_purchase <= max_days))
        .select(*match_keys, "txn_date", "purchase")
    )
    return (
        ledger.filter(is_kind("refund"))
        .join(purchase_by_day, [*match_keys, "txn_date"], "left")
        .select(
            col(DEDUP_KEY).alias("refund_key"),
            "source_name",
            "txn_date",
            "amount_abs",
            col("purchase")[DEDUP_KEY].alias("purchase_key"),
            to_year_month(col("purchase.txn_date")).alias("purchase_month"),
            days_since_purchase.alias("days_since_purchase"),
        )
    )


def spend_net_of_refunds(
    ledger: DataFrame, accounts: DataFrame, max_days: int = 90
) -> DataFrame:
    """Compute monthly spend per household, deducting refunds from the month of purchase.

    Refunds are processed newest first. Each is paired with the latest available matching purchase
    up to ``max_days`` days earlier, so no purchase or refund is counted twice.
    """
    match_keys = ["source_name", "merchant_raw", "amount_abs"]
    refunds = materialize(ledger.filter(is_kind("refund")).dropna(subset=match_keys))
    purchases = ledger.filter("is_spend_target").join(refunds, match_keys, "left_semi")
    legs = materialize(
        refunds.unionByName(purchases).select(
            col(DEDUP_KEY).alias("leg"),
            to_json(struct(*match_keys)).alias("pool"),
            col("transaction_kind").alias("account"),
            is_kind("refund").alias("seeks"),
            # Pairing searches forward in time, so negate the dates to search backward.
            date_from_unix_date(-unix_date("txn_date")).alias("txn_date"),
            "source_name",
            MONTH,
            col("amount_abs").alias("refunded_amount"),
        )
    )
    refunded_keys = pair_in_order(legs, max_days).selectExpr("offer AS leg")
    refunded_df = legs.join(refunded_keys, "leg").withColumnRenamed(
        "leg", "purchase_key"
    )
    spend_df = ledger.filter("is_spend_target").select(
        "source_name", MONTH, "amount_abs"
    )
    measures = {
        "real_spend_amount": total(),
        "refunded_count": count("purchase_key"),
        "refunded_amount": total("refunded_amount"),
    }
    monthly_df = aggregate_by_household(
        union_by_name([spend_df, refunded_df]), accounts, [MONTH], measures
    )
    return monthly_df.withColumn(
        "net_spend", col("real_spend_amount") - col("refunded_amount")
    )


def billing_crosswalk(ledger: DataFrame) -> DataFrame:
    """Break down each month's card spend by statement month."""
    statement_month = col("statement_month")
    month_total = F.sum("spend_amount").over(Window.partitionBy(MONTH))
    return (
        ledger.filter(col("is_spend_target") & is_card())
        .groupBy(
            MONTH,
            when(statement_month.rlike(_YEAR_MONTH_PATTERN), statement_month).alias(
                "statement_month"
            ),
        )
        .agg(row_count().alias("txn_count"), total().alias("spend_amount"))
        .withColumn(
            "month_offset", month_number("statement_month") - month_number(MONTH)
        )
        .withColumn("spend_share", share("spend_amount", month_total))
        .fillna({"statement_month": "unknown"})
    )
