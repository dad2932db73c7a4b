"""Policy rules as column expressions.

Classification has two steps: find the rules that match a row, then look up their outcomes. This
way each text is scanned once, and every outcome can be traced to a rule.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, lower, when

from hearthbook.functions.choices import first_match, map_lookup
from hearthbook.functions.reuse import built_once
from hearthbook.functions.text import matches_keywords
from hearthbook.functions.transactions import (
    is_bank,
    is_inflow,
    is_inflow_expense,
    is_kind,
)
from hearthbook.policy import (
    BANK_KEYWORD_BY_KIND,
    GENERAL_SUBCATEGORY,
    SUBCATEGORY_BY_SOURCE_TYPE,
    CategoryRule,
    Policy,
)
from hearthbook.vocabulary import OTHER_CATEGORY

# Values of ``kind_rule`` besides the names of the policy's inflow rules.
MISLABELLED = "mislabelled"
NO_RULE = "none"

# Values of ``rule_no``. The policy's category rules follow, numbered in order.
NO_CATEGORY_RULE = 0
ALREADY_CATEGORISED = 1
FIRST_POLICY_RULE = 2

# Review reason set by the loader when its only issue was failing to categorise an expense.
LOADER_LOW_CONFIDENCE = "rule_not_confident"


def numbered_category_rules(policy: Policy) -> dict[int, CategoryRule]:
    """Return the policy's category rules, keyed by ``rule_no``."""
    return dict(enumerate(policy.category_rules, FIRST_POLICY_RULE))


def is_categorised_by_fallback(policy: Policy) -> Column:
    """Check whether a classified expense was categorised by a rule with no keywords."""
    rules = numbered_category_rules(policy).items()
    return col("rule_no").isin(
        [rule_no for rule_no, rule in rules if not rule.has_keywords]
    )


def is_uncategorised(column: str) -> Column:
    """Check whether the category is null, empty or the catch-all. Never returns null."""
    return coalesce(column, lit("")).isin("", OTHER_CATEGORY)


@built_once
def kind_by_wording() -> Column:
    """Infer the non-spend kind from keywords in a bank description, or null if none match."""
    description = col("description_raw")
    return first_match(
        (description.contains(keyword), kind)
        for kind, keyword in BANK_KEYWORD_BY_KIND.items()
    )


@built_once
def fitting_rules(policy: Policy) -> dict[str, Column]:
    """Derive ``kind_rule``, ``rule_no`` and ``raised_reason`` from the first matching rules."""
    kind_cases, review_cases = [], []
    for rule in policy.inflow_rules:
        condition = (
            is_inflow()
            & is_bank()
            & matches_keywords("description_raw", rule.keywords, rule.prefixes)
        )
        kind_cases.append((condition, rule.name))
        if rule.review_reason is not None:
            review_cases.append((condition, rule.review_reason))
    category_cases = [
        (~is_kind("expense"), NO_CATEGORY_RULE),
        (~is_uncategorised("category_lv1"), ALREADY_CATEGORISED),
        *(
            (_matches_rule(rule), rule_no)
            for rule_no, rule in numbered_category_rules(policy).items()
        ),
    ]
    return {
        "kind_rule": first_match(
            [*kind_cases, (is_inflow_expense(), MISLABELLED)], NO_RULE
        ),
        "rule_no": first_match(category_cases, NO_CATEGORY_RULE),
        "raised_reason": first_match(review_cases).cast("string"),
    }


@built_once
def rule_outcomes(policy: Policy) -> dict[str, Column]:
    """Return the six corrected columns. All read input values, so apply them in one projection."""
    kinds = {rule.name: rule.kind for rule in policy.inflow_rules} | {
        MISLABELLED: "income"
    }
    categories = {NO_CATEGORY_RULE: lit(None).cast("string")} | {
        rule_no: rule.category
        for rule_no, rule in numbered_category_rules(policy).items()
    }
    is_expense = is_kind("expense")
    lacks_subcategory = is_expense & (coalesce("category_lv2", lit("")) == "")
    subcategory = coalesce(
        map_lookup(lower("source_type"), SUBCATEGORY_BY_SOURCE_TYPE),
        lit(GENERAL_SUBCATEGORY),
    )
    is_resolved = is_expense & (
        is_inflow() | col("review_reason").eqNullSafe(LOADER_LOW_CONFIDENCE)
    )
    still_flagged = col("needs_review_flag").eqNullSafe(True) & ~is_resolved
    return {
        "category_lv1": coalesce(
            map_lookup("rule_no", categories), "category_lv1", lit(OTHER_CATEGORY)
        ),
        "category_lv2": when(lacks_subcategory, subcategory).otherwise(
            col("category_lv2")
        ),
        "transaction_kind": coalesce(
            map_lookup("kind_rule", kinds), "transaction_kind"
        ),
        "is_spend_target": is_expense
        & ~is_inflow()
        & ~col("is_spend_target").eqNullSafe(False),
        "needs_review_flag": isnotnull("raised_reason") | still_flagged,
        "review_reason": coalesce("raised_reason", "review_reason"),
    }


def _matches_rule(rule: CategoryRule) -> Column:
    condition = lit(True)
    if rule.source_type is not None:
        condition &= lower("source_type") == rule.source_type
    if rule.owner_scope is not None:
        condition &= col("owner_scope") == rule.owner_scope
    if rule.has_keywords:
        matches_merchant = matches_keywords("merchant_raw", rule.in_merchant)
        condition &= matches_merchant | matches_keywords(
            "description_raw", rule.in_description
        )
    return condition
