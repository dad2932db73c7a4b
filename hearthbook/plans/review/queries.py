"""Jobs that support manual review of flagged transactions and category rule authoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import review, rule_mining
from hearthbook.plans.books import DRY_RUN_CONFIG, PipelineContext, JobConfig
from hearthbook.sources.keyed_table import STORED_PREFIX, KeyedTable
from hearthbook.vocabulary import DEDUP_KEY, MONTH

REVIEWED_LEDGER = "reviewed_ledger"
INVALID_DECISIONS_TABLE = "review_decisions_set_aside"


def review_decisions_merge(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Merge review decisions into a stored copy of the ledger and return the reviewed rows.

    Ledger inserts, updates and deletes are synced to the copy first, preserving existing decisions.
    Decisions that are invalid or match no transaction are quarantined with a reason.
    """
    ctx = PipelineContext(spark, data_dir, setup)
    ledger = review.add_decision_columns(ctx.ledger)
    with ctx.warehouse.exclusive(REVIEWED_LEDGER):
        table = KeyedTable(ctx.warehouse, REVIEWED_LEDGER, ledger.schema, [DEDUP_KEY])
        table.mirror(ledger, update=review.decision_updates(STORED_PREFIX))
        updates = review.apply_latest_decisions(
            table.read(), review.get_latest_decisions(ctx.decisions), "inner"
        )
        table.merge(updates, update_if=review.LATEST_DECISION.beats(STORED_PREFIX))
        reviewed = table.read()
        ctx.warehouse.replace(
            INVALID_DECISIONS_TABLE,
            review.find_invalid_decisions(ctx.decisions, reviewed),
        )
    return reviewed.filter("decision_id IS NOT NULL").select(
        DEDUP_KEY,
        "decision_id",
        MONTH,
        "amount_abs",
        "kind_before",
        "transaction_kind",
        "category_lv1",
        "is_spend_target",
        "needs_review_flag",
    )


def reviewed_monthly_cashflow(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Report the impact of review decisions on household cashflow and how much is still pending."""
    ctx = PipelineContext(spark, data_dir, setup)
    return review.reviewed_cashflow(ctx.ledger, ctx.decisions, ctx.accounts)


def review_backlog_aging(
    spark: SparkSession,
    data_dir: str,
    setup: JobConfig = DRY_RUN_CONFIG,
    as_of: date = date(2026, 5, 1),
) -> DataFrame:
    """Report the count and age of flagged transactions still awaiting review on ``as_of``."""
    ctx = PipelineContext(spark, data_dir, setup)
    return review.backlog_aging(ctx.ledger, ctx.decisions, as_of)


def proposed_rules_impact(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Evaluate the proposed keyword rules against spend categorized only by fallback rules."""
    ctx = PipelineContext(spark, data_dir, setup)
    unmatched_spend = rule_mining.filter_unmatched_spend(ctx.classified, ctx.policy)
    return rule_mining.rule_impact(unmatched_spend, ctx.proposed_rules)


def proposed_category_shift(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Show how monthly spend by category would be restated if all proposed rules were adopted."""
    ctx = PipelineContext(spark, data_dir, setup)
    unmatched_spend = rule_mining.filter_unmatched_spend(ctx.classified, ctx.policy)
    return rule_mining.category_shift(unmatched_spend, ctx.proposed_rules)


def rule_candidate_merchants(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Return the top 100 merchants by the spend that a new category rule would cover.

    Only fallback-categorized spend counts. Matching ignores case, character width and whitespace.
    """
    ctx = PipelineContext(spark, data_dir, setup)
    unmatched_spend = rule_mining.filter_unmatched_spend(ctx.classified, ctx.policy)
    return rule_mining.rank_candidate_merchants(unmatched_spend)


def recurring_charges(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Find recurring monthly charges, such as rent and subscriptions, that may be fixed costs."""
    return rule_mining.recurring_charges(PipelineContext(spark, data_dir, setup).ledger)
