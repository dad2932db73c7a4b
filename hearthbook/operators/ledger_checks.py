"""Checks of the ledger's invariants. Most compare results before and after the rules are applied."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from hearthbook.functions.measures import row_count, share, total
from hearthbook.functions.rules import kind_by_wording, is_uncategorised
from hearthbook.functions.transactions import (
    PRINTED_FIELDS,
    is_inflow_expense,
    is_real_spend,
    queue_reason,
)
from hearthbook.operators.groups import union_by_name
from hearthbook.vocabulary import (
    DEDUP_KEY,
    MONTH,
    NON_SPEND_KINDS,
    OTHER_CATEGORY,
    UNCLASSIFIED_CATEGORY,
)


def compute_duplicate_histogram(**stage_dfs: DataFrame) -> DataFrame:
    """Count how many dedup keys occur once, twice and so on in each stage."""
    return union_by_name(
        df.groupBy(DEDUP_KEY)
        .agg(row_count().alias("copies"))
        .groupBy(lit(stage).alias("stage"), "copies")
        .agg(row_count().alias("key_count"), F.sum("copies").alias("row_count"))
        for stage, df in stage_dfs.items()
    )


def duplicate_key_count(df: DataFrame) -> DataFrame:
    """Return a single row with the number of dedup keys that occur more than once."""
    duplicate_count = count_if(col("count") > 1)
    return (
        df.groupBy(DEDUP_KEY).count().agg(duplicate_count.alias("duplicate_key_count"))
    )


def inflow_expense_count(df: DataFrame) -> DataFrame:
    """Return a single row with the number of inflows classified as expenses."""
    return df.agg(count_if(is_inflow_expense()).alias("inflow_expense_anomaly_count"))


def check_spend_exclusion(classified: DataFrame) -> DataFrame:
    """Sum the excluded amount and count rows wrongly marked as spend, per non-spend kind."""

    def build_classification(suffix: str) -> Column:
        return struct(
            col(f"transaction_kind{suffix}").alias("transaction_kind"),
            col(f"is_spend_target{suffix}").alias("marked"),
            lit(not suffix).alias("after"),
        )

    unpivoted = classified.select(
        "amount_abs",
        inline(array(build_classification(""), build_classification("_before"))),
    )
    non_spend_kinds = classified.sparkSession.tvf.explode(lit(list(NON_SPEND_KINDS)))
    is_spend = col("marked")
    after_rules = col("after")
    return (
        union_by_name([unpivoted, non_spend_kinds.toDF("transaction_kind")])
        .filter(col("transaction_kind").isin(*NON_SPEND_KINDS))
        .groupBy("transaction_kind")
        .agg(
            count_if(after_rules).alias("row_count"),
            total(where=after_rules).alias("excluded_amount"),
            count_if(is_spend & after_rules).alias("bad_rows"),
            count_if(is_spend & ~after_rules).alias("bad_rows_before"),
        )
    )


def suspect_spend(ledger: DataFrame) -> DataFrame:
    """Summarise real spend whose text suggests a non-spend kind, with its share of monthly spend."""
    month_total = F.sum("amount").over(Window.partitionBy(MONTH))
    return (
        ledger.filter(is_real_spend())
        .groupBy(MONTH, kind_by_wording().alias("suspected_kind"))
        .agg(row_count().alias("row_count"), total().alias("amount"))
        .withColumn("spend_share", share("amount", month_total))
        .filter("suspected_kind IS NOT NULL")
    )


def surviving_duplicate_spend(ledger: DataFrame) -> DataFrame:
    """Estimate the duplicate spend remaining in the ledger per month.

    Identical same-day purchases can be legitimate, but those arrive in the same run. For each set
    of matching rows, the largest count from a single run is treated as valid and the rest as
    duplicates.
    """
    surplus = F.sum("count") - F.max("count")
    match_counts = (
        ledger.filter(is_real_spend())
        .groupBy(MONTH, *PRINTED_FIELDS, "run_id")
        .count()
        .groupBy(MONTH, *PRINTED_FIELDS)
        .agg(F.sum("count").alias("rows"), surplus.alias("surplus"))
    )
    spend, surplus_spend = (
        total(col("amount_abs") * col(n)) for n in ("rows", "surplus")
    )
    return match_counts.groupBy(MONTH).agg(
        F.sum("surplus").alias("surplus_count"),
        surplus_spend.alias("surplus_amount"),
        share(surplus_spend, spend).alias("spend_share"),
    )


def compute_uncategorised_share(
    classified: DataFrame, by_category: DataFrame | None = None
) -> DataFrame:
    """Compute the uncategorised share of monthly spend, before and after the rules are applied.

    If given, the stored table ``by_category`` supplies the post-rule values.
    """
    spend_df = classified.filter(is_real_spend())
    if by_category is None:
        spend_df = spend_df.withColumn("spend_amount", col("amount_abs"))
    else:
        spend_df = union_by_name([spend_df, by_category])
    category = col("category_lv1")
    spend = total("spend_amount")
    other = total("spend_amount", where=category == OTHER_CATEGORY)
    unclassified = total(
        "spend_amount", where=category.isin(OTHER_CATEGORY, UNCLASSIFIED_CATEGORY)
    )
    other_before = total(where=is_uncategorised("category_lv1_before"))
    return (
        spend_df.groupBy(MONTH)
        .agg(
            spend.alias("total_spend"),
            other.alias("other_spend"),
            share(other, spend).alias("other_share"),
            share(unclassified, spend).alias("unclassified_share"),
            share(other_before, spend).alias("other_share_before"),
        )
        .orderBy(MONTH)
    )


def rank_review_reasons(
    classified: DataFrame, review_counts: DataFrame | None = None
) -> DataFrame:
    """Rank review reasons by count per month, alongside the counts before the rules were applied.

    If given, the stored table ``review_counts`` supplies the post-rule counts.
    """

    def build_entry(suffix: str) -> Column:
        return struct(
            queue_reason(suffix).alias("review_reason"),
            col(f"needs_review_flag{suffix}").alias("flagged"),
            lit(int(not suffix)).alias("review_count"),
            lit(bool(suffix)).alias("before"),
        )

    unpivoted = inline(array(build_entry(""), build_entry("_before")))
    entries = classified.select(MONTH, unpivoted).filter("flagged")
    if review_counts is not None:
        entries = union_by_name([entries.filter("before"), review_counts])
    rank_window = Window.partitionBy(MONTH).orderBy(
        desc("review_count"), "review_reason"
    )
    return (
        entries.groupBy(MONTH, "review_reason")
        .agg(
            total("review_count").alias("review_count"),
            count_if("before").alias("review_count_before"),
        )
        .withColumn("reason_rank", row_number().over(rank_window))
        .orderBy(MONTH, "reason_rank")
    )
