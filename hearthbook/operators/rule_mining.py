"""Discover and evaluate category rules for spend that only the fallback rules categorize."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    contains,
    count,
    count_if,
    expr,
    max_by,
    posexplode,
    sort_array,
)

from hearthbook.functions.dates import month_number
from hearthbook.functions.measures import row_count, share, total
from hearthbook.functions.rules import is_categorised_by_fallback
from hearthbook.functions.text import folded
from hearthbook.functions.transactions import payee
from hearthbook.operators.groups import top_n_per_group, union_by_name
from hearthbook.policy import DEFAULT_POLICY, Policy
from hearthbook.vocabulary import MONTH


def filter_unmatched_spend(
    classified_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the spend rows that match no keyword rule."""
    return classified_df.filter(
        col("is_spend_target") & is_categorised_by_fallback(policy)
    )


def match_rules(spend_df: DataFrame, proposed_rules: DataFrame) -> DataFrame:
    """Return one row per transaction and matching enabled rule. ``wins`` marks the first match.

    Rules are handwritten, so their number does not grow with the data. They are sent to every task
    as a single array sorted by priority, which avoids shuffling the transactions.
    """

    def matches_rule(rule: Column) -> Column:
        def matches_field(field: str) -> Column:
            return rule.match_field.isin(field, "both") & contains(
                f"{field}_raw", rule.keyword
            )

        return matches_field("merchant") | matches_field("description")

    rule = expr(
        "struct(priority, rule_id, keyword, match_field, category_lv1 AS new_category)"
    )
    active_rules = proposed_rules.filter("enabled AND keyword != ''").agg(
        sort_array(collect_list(rule))
    )
    return (
        spend_df.withColumn("rules", active_rules.scalar())
        .select(
            *spend_df.columns,
            posexplode(F.filter("rules", matches_rule)).alias("place", "rule"),
        )
        .select(*spend_df.columns, "rule.*", (col("place") == 0).alias("wins"))
    )


def rule_impact(spend_df: DataFrame, proposed_rules: DataFrame) -> DataFrame:
    """Summarize the rows each proposed rule would match, take priority on and recategorize."""
    matches = match_rules(spend_df, proposed_rules).selectExpr(
        "rule_id",
        "amount_abs",
        "wins",
        "wins AND category_lv1 != new_category AS moves",
    )
    return (
        union_by_name([matches, proposed_rules.select("rule_id")])
        .groupBy("rule_id")
        .agg(
            count("wins").alias("matched_count"),
            count_if("wins").alias("won_count"),
            total(where=col("wins")).alias("won_amount"),
            count_if("moves").alias("changed_count"),
        )
    )


def category_shift(spend_df: DataFrame, proposed_rules: DataFrame) -> DataFrame:
    """Aggregate the spend the proposed rules would recategorize, by month, old and new category."""
    return (
        match_rules(spend_df, proposed_rules)
        .filter("wins AND category_lv1 != new_category")
        .groupBy(MONTH, "category_lv1", "new_category")
        .agg(row_count().alias("txn_count"), total().alias("spend_amount"))
    )


def rank_candidate_merchants(spend_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top normalized merchant names by spend, with their cumulative share."""
    spellings = (
        spend_df.filter("merchant_raw IS NOT NULL")
        .groupBy("merchant_raw")
        .agg(total().alias("spend"), row_count().alias("purchases"))
        .withColumn("merchant_name", folded("merchant_raw", separator=" "))
        .filter("merchant_name != ''")
    )
    measures = {
        "spend_amount": F.sum("spend"),
        "txn_count": F.sum("purchases"),
        "spelling_count": row_count(),
    }
    cumulative_spend = F.sum("spend_amount").over(Window.orderBy("rank"))
    return top_n_per_group(spellings, [], "merchant_name", measures, limit).select(
        col("rank").alias("merchant_rank"),
        "merchant_name",
        *measures,
        share(cumulative_spend, "group_total").alias("cumulative_share"),
    )


def recurring_charges(
    ledger: DataFrame, min_months: int = 4, max_spread: float = 1.5
) -> DataFrame:
    """Find consecutive months in which an account paid a payee exactly once, at similar amounts."""
    group_keys = ["source_name", "payee"]
    single_charges = (
        ledger.withColumn("payee", payee())
        .filter("is_spend_target AND amount_abs > 0")
        .dropna(subset=group_keys)
        .groupBy(*group_keys, MONTH)
        .agg(
            row_count().alias("charges"),
            F.max("amount_abs").alias("amount"),
            F.max("category_lv1").alias("category"),
        )
        .filter("charges = 1")
    )
    # Gaps and islands: month number minus row number is constant across consecutive months.
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(MONTH))
    return (
        single_charges.withColumn("streak", month_number(MONTH) - row_number)
        .groupBy(*group_keys, "streak")
        .agg(
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
            row_count().alias("month_count"),
            avg("amount").alias("average_amount"),
            max_by("amount", MONTH).alias("last_amount"),
            max_by("category", MONTH).alias("category_lv1"),
            (F.max("amount") <= F.min("amount") * max_spread).alias("is_steady"),
        )
        .filter(col("is_steady") & (col("month_count") >= min_months))
        .drop("streak", "is_steady")
    )
