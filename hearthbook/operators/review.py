"""Apply manual review decisions to transactions and report on the open review backlog."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    nullif,
    trim,
    when,
)

from hearthbook.functions.measures import row_count, total
from hearthbook.functions.preference import RowOrdering
from hearthbook.functions.transactions import queue_reason
from hearthbook.operators.groups import first_per_group, union_by_name
from hearthbook.operators.households import aggregate_by_household, income, spend
from hearthbook.sources.folders import materialize
from hearthbook.sources.schemas import REVIEW_QUEUE, LATEST_DECISIONS
from hearthbook.vocabulary import DEDUP_KEY, KINDS, MONTH

LATEST_DECISION = RowOrdering(highest=("decided_at", "decision_id"))

_DECISION_FIELDS = [field for field in LATEST_DECISIONS if field.name != DEDUP_KEY]


def get_latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest valid decision for each dedup key."""
    valid_df = (
        _with_dedup_key(decisions)
        .filter(_is_valid_decision())
        .select(*LATEST_DECISIONS.names)
    )
    return first_per_group(valid_df, [DEDUP_KEY], LATEST_DECISION.best_first())


def find_invalid_decisions(decisions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the distinct decisions that cannot be applied to the ledger, with the reason."""
    valid_df = _with_dedup_key(decisions).filter(_is_valid_decision())
    # Deduplicate IDs before the ledger join so repeated decisions on one ID add no join cost.
    unknown_ids = materialize(
        valid_df.select(DEDUP_KEY).distinct().join(ledger, DEDUP_KEY, "left_anti")
    )
    unmatched_df = valid_df.join(unknown_ids, DEDUP_KEY, "left_semi")
    reason = (
        when(~_has_valid_kind(), "invalid_kind")
        .when(isnull("txn_id"), "missing_id")
        .otherwise("unknown_transaction")
    )
    rejected_df = union_by_name(
        [decisions.filter(~_is_valid_decision()), unmatched_df.drop(DEDUP_KEY)]
    )
    return rejected_df.distinct().withColumn("reason", reason)


def add_decision_columns(ledger: DataFrame) -> DataFrame:
    """Add null decision columns and keep a copy of the rule-assigned kind and category."""
    original_values = {
        "kind_before": col("transaction_kind"),
        "category_before": col("category_lv1"),
    }
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in _DECISION_FIELDS
    }
    return ledger.withColumns(original_values | null_columns)


def decision_updates(prefix: str) -> dict[str, Column]:
    """Build update expressions that apply the decision, if any, in the prefixed columns.

    The target rows must have the columns added by ``add_decision_columns``.
    """
    decision = {field.name: col(prefix + field.name) for field in _DECISION_FIELDS}
    kind = decision["decided_kind"]
    category = nullif(decision["decided_category"], lit(""))
    return {
        "transaction_kind": coalesce(kind, "kind_before"),
        "category_lv1": coalesce(category, "category_before"),
        "is_spend_target": coalesce(kind == "expense", "is_spend_target"),
        "needs_review_flag": coalesce(kind == "unknown", "needs_review_flag"),
        **decision,
    }


def apply_latest_decisions(
    df: DataFrame, latest_decisions: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply the latest decisions to the output of ``add_decision_columns``.

    Pass ``how="inner"`` to drop rows that have no decision.
    """
    column_mapping = {field.name: f"winning_{field.name}" for field in _DECISION_FIELDS}
    joined_df = df.join(
        latest_decisions.withColumnsRenamed(column_mapping), DEDUP_KEY, how
    )
    return joined_df.withColumns(decision_updates("winning_")).drop(
        *column_mapping.values()
    )


def build_queue_entries(ledger: DataFrame, latest_decisions: DataFrame) -> DataFrame:
    """Apply decisions to the ledger and select the review queue columns plus ``is_open``."""
    reviewed_df = apply_latest_decisions(add_decision_columns(ledger), latest_decisions)
    return reviewed_df.selectExpr(*REVIEW_QUEUE.names, "needs_review_flag AS is_open")


def reviewed_cashflow(
    ledger: DataFrame, decisions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute monthly income and spend per household, before and after review decisions."""
    baseline_df = add_decision_columns(ledger).withColumn(
        "was_spend", col("is_spend_target")
    )
    measures = {
        "income_by_rules": total(where=col("kind_before") == "income"),
        "spend_by_rules": total(where=col("was_spend")),
        "income_amount": income(),
        "real_spend_amount": spend(),
        "decided_count": count("decision_id"),
        "open_count": count_if("needs_review_flag"),
        "open_amount": total(where=col("needs_review_flag")),
    }
    reviewed_df = apply_latest_decisions(baseline_df, get_latest_decisions(decisions))
    return aggregate_by_household(reviewed_df, accounts, [MONTH], measures)


def backlog_aging(ledger: DataFrame, decisions: DataFrame, as_of: date) -> DataFrame:
    """Summarize flagged rows still open at the start of ``as_of``, by reason and age band."""
    age_days = datediff(lit(as_of), "txn_date")
    age_band = (
        when(age_days <= 30, "1-30").when(age_days <= 90, "31-90").otherwise("91+")
    )
    flagged_df = ledger.filter(col("needs_review_flag") & (col("txn_date") < as_of))
    return (
        build_queue_entries(
            flagged_df,
            get_latest_decisions(decisions.filter(col("decided_at") < as_of)),
        )
        .filter("is_open")
        .groupBy(queue_reason().alias("review_reason"), age_band.alias("age_band"))
        .agg(
            row_count().alias("open_count"),
            total().alias("open_amount"),
            count_distinct("source_name").alias("source_count"),
            F.min("txn_date").alias("oldest_date"),
        )
    )


def _with_dedup_key(decisions: DataFrame) -> DataFrame:
    return decisions.withColumn(DEDUP_KEY, trim("txn_id"))


def _has_valid_kind() -> Column:
    return col("decided_kind").isin(*KINDS).eqNullSafe(True)


def _is_valid_decision() -> Column:
    return _has_valid_kind() & isnotnull("txn_id")
