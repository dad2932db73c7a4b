"""Assign and audit ``matched_group_id``, which links bills to debits and pairs transfer legs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    rint,
    sha2,
    when,
)

from hearthbook.functions.dates import read_date
from hearthbook.functions.measures import row_count, total
from hearthbook.functions.rules import kind_by_wording
from hearthbook.functions.transactions import is_bank, is_card, is_inflow, is_kind
from hearthbook.operators.groups import union_by_name
from hearthbook.operators.joins import join_dimension
from hearthbook.operators.matching import billed_amount
from hearthbook.operators.pairing import pair_in_order, pair_in_range
from hearthbook.sources.folders import materialize
from hearthbook.vocabulary import HOUSEHOLD, DEDUP_KEY

_OUTPUT_COLUMNS = (DEDUP_KEY, "source_name", "txn_date", "amount_signed", "match_role")

# Upper bound on bank fees, in yen.
_FEE_LIMIT = 1000

# Allowed debit-to-bill ratio. Bills are often missing purchases, but rarely refunds.
_DEBIT_RANGE = (0.8, 4.0)


def audit_matched_groups(ledger: DataFrame) -> DataFrame:
    """Report each matched group's imbalance and whether its spend is double counted."""
    card_spend = total(where=col("is_spend_target") & is_card())
    bank_spend = total(where=col("is_spend_target") & is_bank())
    imbalance = total("amount_signed", is_bank()) - total("amount_signed", is_card())
    return (
        ledger.filter("matched_group_id != ''")
        .groupBy("matched_group_id")
        .agg(
            row_count().alias("member_count"),
            count_distinct("source_name").alias("source_count"),
            card_spend.alias("card_spend"),
            bank_spend.alias("bank_spend"),
            ((card_spend > 0) & (bank_spend > 0)).alias("double_counted"),
            imbalance.alias("imbalance"),
        )
    )


def assign(ledger: DataFrame, accounts: DataFrame, max_days: int = 5) -> DataFrame:
    """Compute ``matched_group_id`` for every ledger row, ignoring the loaded value.

    A card's rows with the same due date form a bill. A bill is matched to a debit on the funding
    account, and an outgoing transfer to an incoming one in the same household, up to ``max_days``
    days later.

    Equal amounts are matched first, with ``matched_by`` set to ``exact``. The remaining legs are
    eligible for an ``approximate`` match: a bill to a debit of 0.8 to 4 times its amount, and a
    transfer to an inflow whose shortfall is within the bank fee limit. Each is matched to the
    earliest eligible unmatched leg, with no limit on the number of candidates skipped.
    """
    roles_df = materialize(_with_match_role(ledger, accounts))
    candidates = roles_df.filter("match_role IS NOT NULL").withColumn("leg", _leg_id())
    legs = materialize(_aggregate_legs(candidates))
    # A small negative bill rounds to -0.0. Adding zero normalizes it to 0.0.
    pooled_legs = legs.withColumn("pool", concat_ws(" ", rint("amount") + 0.0, "venue"))
    exact_matches = materialize(
        _explode_group_members(pair_in_order(pooled_legs, max_days), "exact")
    )
    unmatched_legs = _with_amount_range(
        legs.join(exact_matches, "leg", "left_anti")
    ).withColumnRenamed("venue", "pool")
    approx_matches = materialize(
        _explode_group_members(pair_in_range(unmatched_legs, max_days), "approximate")
    )
    members = exact_matches.unionByName(approx_matches)
    assigned_df = candidates.join(members, "leg", "left")
    result_df = union_by_name([assigned_df, roles_df.filter("match_role IS NULL")])
    return result_df.select(*_OUTPUT_COLUMNS, "matched_group_id", "matched_by")


def _with_match_role(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Derive each row's ``match_role`` and the scope (``venue``), date and amount to match on.

    Debits and transfers are also detected by keyword, as loaders label many of them as expenses.
    """

    def matches_kind(kind: str) -> Column:
        return is_kind(kind) | (kind_by_wording() == kind)

    is_card_account = lower(coalesce("listed_type", "source_type")) == "card"
    payer = coalesce("funding_account", "listed_payer")
    due_date = col("due_date")
    is_transfer = matches_kind("internal_transfer") & isnotnull(HOUSEHOLD)
    role = (
        when(isnull("source_name"), None)
        .when(
            is_card_account, when(isnotnull(payer) & isnotnull(due_date), "card_usage")
        )
        .when(matches_kind("card_payment") & ~is_inflow(), "card_debit")
        .when(is_transfer & (col("amount_signed") < 0), "transfer_out")
        .when(is_transfer & (col("amount_signed") > 0), "transfer_in")
    )
    is_usage = col("match_role") == "card_usage"
    is_debit = col("match_role") == "card_debit"
    account = when(is_usage, payer).when(is_debit, col("source_name"))
    match_scope = coalesce(concat(lit("at "), account), concat(lit("in "), HOUSEHOLD))
    account_lookup = accounts.selectExpr(
        "source_name",
        HOUSEHOLD,
        "source_type AS listed_type",
        "funding_account AS listed_payer",
    )
    return (
        join_dimension(ledger, account_lookup, "source_name", "left")
        .withColumn("due_date", read_date("payment_due_date"))
        .withColumn("match_role", role)
        .select(
            *_OUTPUT_COLUMNS,
            match_scope.alias("venue"),
            when(is_usage, due_date).otherwise(col("txn_date")).alias("day"),
            when(is_usage, billed_amount())
            .otherwise(col("amount_abs"))
            .alias("amount"),
        )
    )


def _leg_id() -> Column:
    """Build a collision-free leg ID: one per bill for card usage, otherwise one per row."""
    bill_id = concat_ws(
        " ", lit("bill"), "day", length("source_name"), "source_name", "venue"
    )
    return when(col("match_role") == "card_usage", bill_id).otherwise(
        concat(lit("row "), DEDUP_KEY)
    )


def _aggregate_legs(candidates: DataFrame) -> DataFrame:
    role = col("match_role")
    return candidates.groupBy(
        "leg",
        "venue",
        col("source_name").alias("account"),
        col("day").alias("txn_date"),
        role.isin("card_usage", "transfer_out").alias("seeks"),
        role.startswith("transfer").alias("is_transfer"),
    ).agg(total("amount").alias("amount"))


def _explode_group_members(pairs: DataFrame, matched_by: str) -> DataFrame:
    return pairs.select(
        explode(array("seeker", "offer")).alias("leg"),
        concat(lit("g"), sha2("seeker", 256).substr(1, 32)).alias("matched_group_id"),
        lit(matched_by).alias("matched_by"),
    )


def _with_amount_range(legs: DataFrame) -> DataFrame:
    """Add ``lowest`` and ``highest`` match bounds, dropping non-finite amounts and zero bills."""
    amount = col("amount")
    is_transfer = col("is_transfer")
    debit_bounds = [amount * factor for factor in _DEBIT_RANGE]
    is_zero_bill = col("seeks") & ~is_transfer & (amount == 0)
    return legs.filter((F.abs(amount) < float("inf")) & ~is_zero_bill).withColumns(
        {
            "lowest": when(is_transfer, amount - _FEE_LIMIT).otherwise(
                least(*debit_bounds)
            ),
            "highest": when(is_transfer, amount).otherwise(greatest(*debit_bounds)),
        }
    )
