"""Reports that explain which rows the canonical layer dropped, changed and retained."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    inline,
    isnull,
    lit,
    lower,
    rint,
    struct,
    when,
)

from hearthbook.functions import rules
from hearthbook.functions.dates import to_year_month, read_date
from hearthbook.functions.measures import alias_columns, row_count, share, total
from hearthbook.functions.transactions import is_inflow, is_kind, qa_issue
from hearthbook.operators.groups import union_by_name
from hearthbook.policy import DEFAULT_POLICY, Policy
from hearthbook.vocabulary import DEDUP_KEY, MONTH, QA_ISSUES


def compare_issues_before_after(classified: DataFrame) -> DataFrame:
    """Return each transaction's QA issue before and after classification."""
    issues = alias_columns(qa_issue_before=qa_issue("_before"), qa_issue=qa_issue())
    return classified.select(
        DEDUP_KEY, MONTH, "source_name", "transaction_kind", "amount_abs", *issues
    )


def count_issues(typed: DataFrame, classified: DataFrame) -> DataFrame:
    """Return row counts and amounts per stage, QA issue and month, with zeros where none occur."""
    typed_issues = typed.select(MONTH, "amount_abs", qa_issue().alias("typed"))
    classified_issues = classified.select(
        MONTH,
        "amount_abs",
        qa_issue("_before").alias("deduped"),
        qa_issue().alias("reclassified"),
    )

    def summarise_issue(stage: str, issue: str) -> Column:
        has_issue = col(stage) == issue
        return struct(
            lit(stage).alias("stage"),
            lit(issue).alias("qa_issue"),
            MONTH,
            count_if(has_issue).alias("row_count"),
            total(where=has_issue).alias("amount"),
        )

    summaries = [
        summarise_issue(*pair)
        for pair in product(["typed", "deduped", "reclassified"], QA_ISSUES)
    ]
    by_month = union_by_name([typed_issues, classified_issues]).groupBy(MONTH)
    return by_month.agg(array(*summaries).alias("cells")).select(inline("cells"))


def count_loaded_issues(deduped: DataFrame) -> DataFrame:
    """Count pre-classification QA issues per account to identify faulty loaders."""
    return (
        deduped.withColumn("qa_issue", qa_issue())
        .filter("qa_issue IS NOT NULL")
        .groupBy("source_name", "qa_issue")
        .agg(row_count().alias("row_count"), total().alias("amount"))
    )


def count_rule_hits(
    classified: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return transaction counts and amounts per category rule, including rules that never fire."""
    is_changed = ~equal_null("category_lv1", "category_lv1_before")
    hits = classified.select("rule_no", "amount_abs", is_changed.alias("changed"))
    rule_numbers = list(range(rules.FIRST_POLICY_RULE + len(policy.category_rules)))
    all_rules = classified.sparkSession.tvf.explode(lit(rule_numbers)).toDF("rule_no")
    return (
        union_by_name([hits, all_rules])
        .groupBy("rule_no")
        .agg(
            count("changed").alias("row_count"),
            total().alias("amount"),
            count_if("changed").alias("changed_count"),
        )
    )


def count_kind_transitions(classified: DataFrame) -> DataFrame:
    """Count transactions by kind rule and by their kind before and after classification."""
    transitions = classified.groupBy(
        col("kind_rule").alias("rule"),
        coalesce("transaction_kind_before", lit("missing")).alias("kind_before"),
        coalesce("transaction_kind", lit("missing")).alias("kind_after"),
    )
    return transitions.agg(row_count().alias("row_count"), total().alias("amount"))


def summarise_income_origins(classified: DataFrame) -> DataFrame:
    """Summarise monthly income by the rule that classified it and the receiving account type."""
    month_total = F.sum("amount").over(Window.partitionBy(MONTH))
    return (
        classified.filter(is_kind("income"))
        .groupBy(
            MONTH,
            col("kind_rule").alias("rule"),
            coalesce(lower("source_type"), lit("missing")).alias("source_type"),
        )
        .agg(row_count().alias("row_count"), total().alias("amount"))
        .withColumn("income_share", share("amount", month_total))
    )


def build_spend_bridge(
    silver: DataFrame, deduped: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile Silver expense rows to real spend, by month and reason for inclusion or exclusion.

    All in-scope rows start in the duplicate bucket, and offsetting entries move each retained record
    to its final bucket. Ranking duplicates instead would cause skew by sending all rows with the
    same placeholder id to one task.
    """

    def build_entry(bucket: Column, sign: int) -> list[Column]:
        return alias_columns(
            bucket=bucket, rows=lit(sign), money=col("amount_abs") * sign
        )

    txn_date = col("day")
    duplicate_bucket = lit("duplicate")
    scope_bucket = when(isnull(txn_date), "no_date").when(
        txn_date < policy.window_start, "before_window"
    )
    silver_entries = (
        silver.filter(is_kind("expense"))
        .select(read_date("txn_date").alias("day"), F.abs("amount").alias("amount_abs"))
        .select(
            to_year_month(txn_date).alias(MONTH),
            *build_entry(scope_bucket.otherwise(duplicate_bucket), +1)
        )
        .fillna({MONTH: "unknown"})
    )
    final_bucket = (
        when(is_inflow(), "inflow")
        .when(~col("is_spend_target"), "not_spend_target")
        .otherwise("real_spend")
    )
    entry_pair = array(
        struct(*build_entry(duplicate_bucket, -1)),
        struct(*build_entry(final_bucket, +1)),
    )
    offsetting_entries = deduped.filter(is_kind("expense")).select(
        MONTH, inline(entry_pair)
    )
    # Whole yen sum exactly. Sum fractions separately so offsetting a large amount loses no precision.
    whole_yen = rint("money")
    amount = total(whole_yen) + total(col("money") - whole_yen)
    return (
        union_by_name([silver_entries, offsetting_entries])
        .groupBy(MONTH, "bucket")
        .agg(F.sum("rows").alias("row_count"), amount.alias("amount"))
        .filter("row_count > 0")
    )
