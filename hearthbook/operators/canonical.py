"""The canonical layer: Silver rows are typed, keyed, deduplicated and classified.

The pipeline takes one scan and one shuffle, and runs no Python on the executors. Keys are counted
up front only when Silver is too large for the session's shuffle partitions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from hearthbook.functions import rules
from hearthbook.functions.dates import (
    DATE_PATTERN,
    has_date_form,
    may_be_from,
    to_year_month,
)
from hearthbook.functions.preference import RowOrdering
from hearthbook.functions.reuse import built_once
from hearthbook.functions.transactions import dedup_key, qa_issue, signed_amount
from hearthbook.operators.groups import first_per_group, prefilter_group_candidates
from hearthbook.policy import DEFAULT_POLICY, Policy
from hearthbook.sources.schemas import SILVER
from hearthbook.vocabulary import (
    INFLOW_AS_EXPENSE,
    DEDUP_KEY,
    MONTH,
    NON_SPEND_AS_SPEND,
    NON_SPEND_KINDS,
)

_PASSTHROUGH_COLUMNS = tuple(
    name for name in SILVER.names if name not in ("txn_date", "amount")
)
_CONVERSION_EXPRS = ("try_cast(txn_date AS date) AS txn_date", "amount AS amount_raw")
_CLASSIFICATION_COLUMNS = (
    "transaction_kind",
    "is_spend_target",
    "needs_review_flag",
    "review_reason",
)

DERIVED_COLUMNS = (MONTH, "amount_abs", "amount_signed")
RECLASSIFIED_COLUMNS = ("category_lv1", "category_lv2", *_CLASSIFICATION_COLUMNS)
LEDGER_COLUMNS = (
    *(name for name in _PASSTHROUGH_COLUMNS if name not in _CLASSIFICATION_COLUMNS),
    "txn_date",
    MONTH,
    "amount_raw",
    "amount_abs",
    "amount_signed",
    DEDUP_KEY,
    *_CLASSIFICATION_COLUMNS,
)
_AS_LOADED_EXPRS = tuple(
    f"{name}_before AS {name}" if name in RECLASSIFIED_COLUMNS else name
    for name in (
        *_PASSTHROUGH_COLUMNS,
        "txn_date",
        "amount_raw",
        *DERIVED_COLUMNS,
        DEDUP_KEY,
    )
)

# Deduplication prefers the highest run id, then the latest date. The remaining columns are
# tie-breakers that make the result independent of input order.
DEDUP_ORDER = RowOrdering(
    highest=("run_id", "txn_date"),
    lowest=(*(name for name in _PASSTHROUGH_COLUMNS if name != "run_id"), "amount_raw"),
)

# The same ordering for the output of ``classify``, which must be ranked on its original values.
CLASSIFIED_DEDUP_ORDER = RowOrdering(
    highest=DEDUP_ORDER.highest,
    lowest=tuple(
        f"{name}_before" if name in RECLASSIFIED_COLUMNS else name
        for name in DEDUP_ORDER.lowest
    ),
)


def prefilter_to_window(
    silver: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Drop Silver rows that clearly predate the analysis window, enabling Parquet row group pruning."""
    return silver.filter(may_be_from("txn_date", f"{policy.window_start:%Y-%m}"))


def parse_txn_dates(silver: DataFrame, since: date | None = None) -> DataFrame:
    """Parse ``txn_date``, drop rows with invalid dates and rename ``amount`` to ``amount_raw``."""
    parsed = silver.filter(has_date_form("txn_date")).selectExpr(
        *_PASSTHROUGH_COLUMNS, *_CONVERSION_EXPRS
    )
    return parsed.filter(col("txn_date") >= since if since else isnotnull("txn_date"))


def filter_to_window(silver: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return rows with a valid date inside the analysis window."""
    return parse_txn_dates(prefilter_to_window(silver, policy), policy.window_start)


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Add the month key and the absolute and signed amounts."""
    return df.withColumns(_derived_columns())


def typed(silver: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the typed stage: all in-scope rows, including duplicates, with month and amounts."""
    return with_derived_columns(filter_to_window(silver, policy))


def with_dedup_key(df: DataFrame) -> DataFrame:
    """Add the dedup key shared by all duplicates of a transaction."""
    return df.withColumn(DEDUP_KEY, dedup_key())


def select_best_records(
    keyed: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Return the top-ranked record per group. Larger inputs use more sort tasks, not larger ones."""
    order_by = order_by or DEDUP_ORDER.best_first()
    return first_per_group(
        prefilter_group_candidates(keyed, group_cols, order_by), group_cols, order_by
    )


def deduplicate(keyed: DataFrame) -> DataFrame:
    """Build the deduped stage: the full top-ranked record for each dedup key.

    Derived columns are recomputed afterwards, which is cheaper than shuffling them.
    """
    deduped = select_best_records(keyed.drop(*DERIVED_COLUMNS), [DEDUP_KEY])
    return with_derived_columns(deduped).selectExpr(
        f"* EXCEPT ({DEDUP_KEY})", DEDUP_KEY
    )


def select_best_values(
    keyed: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the given source columns from the top-ranked record of each group.

    Tie-breakers after the last requested column cannot affect the result. Spark cannot infer this,
    so they are pruned here to avoid reading and shuffling them.
    """
    num_sort_cols = 1 + max(
        map((DEDUP_ORDER.highest + DEDUP_ORDER.lowest).index, columns)
    )
    return select_best_records(
        keyed, keys, DEDUP_ORDER.best_first()[:num_sort_cols]
    ).select(*keys, *columns)


def classify(deduped: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Apply the kind, spend, review and category rules, and add audit columns.

    Alongside the ledger columns, ``kind_rule`` and ``rule_no`` identify the applied rules, and
    ``<column>_before`` holds the original value of each reclassified column.
    """
    return (
        deduped.withColumns(rules.fitting_rules(policy) | _before_columns())
        .withColumns(rules.rule_outcomes(policy))
        .drop("raised_reason")
    )


def as_ledger(classified: DataFrame) -> DataFrame:
    """Return the reclassified stage: the ledger that all reports read, without audit columns."""
    return classified.selectExpr(*LEDGER_COLUMNS)


def restore_deduped(classified: DataFrame) -> DataFrame:
    """Reconstruct the deduped stage from classified rows."""
    return classified.selectExpr(*_AS_LOADED_EXPRS)


def with_qa_issue(ledger: DataFrame) -> DataFrame:
    """Build the QA stage: the ledger plus ``qa_issue``, which is null when the rules are correct."""
    return ledger.withColumn("qa_issue", qa_issue())


def build_deduped(silver: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the deduped stage from Silver."""
    return deduplicate(with_dedup_key(filter_to_window(silver, policy)))


def build_classified(silver: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the ledger from Silver, including audit columns."""
    return classify(build_deduped(silver, policy), policy)


def build_ledger(silver: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the ledger from Silver."""
    return as_ledger(build_classified(silver, policy))


def build_typed_sql(silver_table: str, policy: Policy = DEFAULT_POLICY) -> str:
    """Return the SQL equivalent of ``typed`` over the given table, for use in a persistent view."""
    return f"""
        SELECT
            *,
            left(string(txn_date), 7) AS {MONTH},
            abs(amount_raw) AS amount_abs,
            decode(lower(direction), 'inflow', amount_abs, 'outflow', -amount_abs, amount_raw)
                AS amount_signed
        FROM (
            SELECT {", ".join(_PASSTHROUGH_COLUMNS + _CONVERSION_EXPRS)}
            FROM {silver_table}
            WHERE txn_date RLIKE r'{DATE_PATTERN}'
        )
        WHERE txn_date >= DATE '{policy.window_start}'
    """


def build_stages_sql(classified_table: str) -> list[str]:
    """Return the view queries for the deduped, reclassified and QA stages of the given table."""
    qa_issue_expr = f"""
        CASE
            WHEN transaction_kind = 'expense' AND lower(direction) = 'inflow'
                THEN '{INFLOW_AS_EXPENSE}'
            WHEN is_spend_target AND transaction_kind IN {NON_SPEND_KINDS}
                THEN '{NON_SPEND_AS_SPEND}'
        END AS qa_issue
    """
    projections = _AS_LOADED_EXPRS, LEDGER_COLUMNS, (*LEDGER_COLUMNS, qa_issue_expr)
    return [
        f"SELECT {', '.join(columns)} FROM {classified_table}"
        for columns in projections
    ]


@built_once
def _derived_columns() -> dict[str, Column]:
    return dict(
        zip(
            DERIVED_COLUMNS,
            [to_year_month(col("txn_date")), F.abs("amount_raw"), signed_amount()],
        )
    )


@built_once
def _before_columns() -> dict[str, Column]:
    return {f"{name}_before": col(name) for name in RECLASSIFIED_COLUMNS}
