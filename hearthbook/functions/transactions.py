"""Column expressions for transaction direction, deduplication keys and data quality checks.

The ``is_`` and ``has_`` predicates never return null. Direction and source type are compared
case-insensitively without trimming; kinds and statuses must match exactly. Pass ``_before`` as
``suffix`` to evaluate a classified row's original values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    lit,
    lower,
    sha2,
    trim,
    when,
)

from hearthbook.functions.reuse import built_once
from hearthbook.vocabulary import INFLOW_AS_EXPENSE, NON_SPEND_AS_SPEND, NON_SPEND_KINDS

# Business key for transactions without an id, in the order the fields are hashed.
BUSINESS_FIELDS = (
    "source_name",
    "txn_date",
    "amount_raw",
    "merchant_raw",
    "description_raw",
    "transaction_kind",
)

# Fields shown on a statement, independent of the id, kind or sign assigned by a loader.
PRINTED_FIELDS = (
    "source_name",
    "txn_date",
    "amount_abs",
    "merchant_raw",
    "description_raw",
)


@built_once
def is_inflow() -> Column:
    """Check whether the transaction is an inflow."""
    return lower("direction").eqNullSafe("inflow")


@built_once
def is_outflow() -> Column:
    """Check whether the transaction is an outflow."""
    return lower("direction").eqNullSafe("outflow")


@built_once
def is_bank() -> Column:
    """Check whether the row comes from a bank account."""
    return lower("source_type").eqNullSafe("bank")


@built_once
def is_card() -> Column:
    """Check whether the row comes from a card."""
    return lower("source_type").eqNullSafe("card")


@built_once
def is_kind(kind: str, suffix: str = "") -> Column:
    """Check whether the transaction is of the given kind."""
    return col(f"transaction_kind{suffix}").eqNullSafe(kind)


@built_once
def is_real_spend() -> Column:
    """Check whether a ledger row counts as spend."""
    return is_kind("expense") & col("is_spend_target").eqNullSafe(True)


@built_once
def is_inflow_expense(suffix: str = "") -> Column:
    """Check whether an inflow is classified as an expense."""
    return is_kind("expense", suffix) & is_inflow()


@built_once
def is_non_spend_as_spend(suffix: str = "") -> Column:
    """Check whether a transaction of a non-spend kind is flagged as spend."""
    is_non_spend = col(f"transaction_kind{suffix}").isin(*NON_SPEND_KINDS)
    return (col(f"is_spend_target{suffix}") & is_non_spend).eqNullSafe(True)


@built_once
def is_complete() -> Column:
    """Check whether the loader marked the row's source data as complete."""
    return col("data_completeness_status").eqNullSafe("complete")


@built_once
def has_id() -> Column:
    """Check whether ``txn_id`` is non-null and non-empty after trimming spaces."""
    return coalesce(trim("txn_id"), lit("")) != ""


@built_once
def payee() -> Column:
    """Return the merchant, falling back to the description when null, as it is for bank rows."""
    return coalesce("merchant_raw", "description_raw")


def signed_amount() -> Column:
    """Return the amount as positive for inflows, negative for outflows and otherwise unchanged."""
    abs_amount = F.abs("amount_raw")
    return (
        when(is_inflow(), abs_amount)
        .when(is_outflow(), -abs_amount)
        .otherwise(col("amount_raw"))
    )


@built_once
def dedup_key() -> Column:
    """Return the deduplication key: the id if present, otherwise a hash of the business fields."""
    fields = array(*(col(name).cast("string") for name in BUSINESS_FIELDS))
    content_hash = sha2(array_join(fields, "||", null_replacement=""), 256)
    # The key is never null. Making it non-nullable keeps joins on it from rehashing every row.
    return coalesce(when(has_id(), trim("txn_id")), content_hash, lit(""))


@built_once
def qa_issue(suffix: str = "") -> Column:
    """Return the row's semantic data quality issue, or null if it has none."""
    return when(is_inflow_expense(suffix), INFLOW_AS_EXPENSE).when(
        is_non_spend_as_spend(suffix), NON_SPEND_AS_SPEND
    )


@built_once
def queue_reason(suffix: str = "") -> Column:
    """Return the review reason used to group flagged rows, defaulting to ``unspecified``."""
    return coalesce(f"review_reason{suffix}", lit("unspecified"))
