"""Data quality gate: ten checks that validate a build, either overall or per household.

Metrics from all tables are unioned and aggregated to one row per month and one per completeness
status. Each check is an aggregate over those few rows, so the gate needs no join.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    desc,
    inline,
    lit,
    nullifzero,
    overlay,
    replace,
    row_number,
    sort_array,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from hearthbook.functions.choices import map_lookup
from hearthbook.functions.measures import alias_columns, sums, total
from hearthbook.functions.reuse import built_once
from hearthbook.functions.transactions import qa_issue
from hearthbook.operators import households
from hearthbook.operators.groups import union_by_name
from hearthbook.policy import DEFAULT_POLICY, Policy
from hearthbook.sources.splits import (
    scale_shuffle_partitions,
    materialize_with_scaled_shuffle,
)
from hearthbook.vocabulary import (
    HOUSEHOLD,
    INFLOW_AS_EXPENSE,
    DEDUP_KEY,
    MONTH,
    NON_SPEND_AS_SPEND,
    OTHER_CATEGORY,
    UNCLASSIFIED_CATEGORY,
)

STATUSES = ("FAIL", "WARN", "PASS")

_MONTH_METRIC = "min_year_month"
_SHARE_METRIC = "max_unclassified_share"

# Monthly metrics that the checks are evaluated on.
_METRIC_COLUMNS = (
    "repeated_keys",
    "inflow_expenses",
    "false_spend",
    "income_amount",
    "real_spend_amount",
    "net_cashflow",
    "known_spend",
    "unclassified",
    "review_count",
    "owners",
)


@dataclass(frozen=True)
class QualityCheck:
    """A check that passes if ``meets(observed, limit)`` is true. A null aggregate never passes."""

    metric: str
    observed: Column
    meets: Callable[[Column, float], Column] = operator.eq
    limit: float = 0
    otherwise: str = "FAIL"


@built_once
def checks(policy: Policy) -> dict[str, QualityCheck]:
    """Return the ten checks keyed by ID. Dashboards depend on these IDs and metric names."""
    first_month = replace(F.min(MONTH), lit("-"))
    spend = col("real_spend_amount")
    net_mismatch = col("net_cashflow") != col("income_amount") - spend
    known_spend = col("known_spend")
    unclassified_share = when(known_spend == 0, 0).otherwise(
        col("unclassified") / known_spend
    )
    max_reviews = nullifzero(F.max("review_count"))
    return {
        "A1_scope_min_month": QualityCheck(
            _MONTH_METRIC, first_month, operator.ge, int(f"{policy.window_start:%Y%m}")
        ),
        "B1_duplicate_keys": QualityCheck("duplicate_keys", total("repeated_keys")),
        "C1_inflow_expense_anomaly": QualityCheck("rows", total("inflow_expenses")),
        "C2_excluded_kind_spend": QualityCheck("rows", total("false_spend")),
        "D2_cashflow_formula": QualityCheck("mismatch_months", count_if(net_mismatch)),
        "E1_unclassified_ratio_le_20pct": QualityCheck(
            _SHARE_METRIC,
            F.max(unclassified_share),
            operator.le,
            policy.max_unclassified_share,
        ),
        "F1_review_queue_le_20": QualityCheck(
            "max_monthly_review_count",
            max_reviews,
            operator.le,
            policy.max_monthly_reviews,
        ),
        "F2_owner_coverage_check": QualityCheck(
            "min_owner_scope_count", F.min("owners"), operator.ge, 1
        ),
        "X1_data_completeness_presence": QualityCheck(
            "distinct_status", count("status"), operator.ge, 1
        ),
        "X2_spend_scale_sanity": QualityCheck(
            "months_over_5m",
            count_if(spend > policy.max_monthly_spend),
            otherwise="WARN",
        ),
    }


def validate_build(
    ledger: DataFrame, tables: Mapping[str, DataFrame], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run the ten checks on a stored ledger and the Gold tables built from it."""
    duplicate_keys = ledger.groupBy(DEDUP_KEY).count().filter("count > 1")
    category_spend = _category_spend_metrics(col("spend_amount"))
    metric_dfs = [
        duplicate_keys.selectExpr("1 AS repeated_keys"),
        ledger.select(MONTH, *alias_columns(**_defect_metrics())),
        tables["monthly_cashflow"],
        tables["monthly_spend_by_category"].select(
            MONTH, *alias_columns(**category_spend)
        ),
        tables["review_queue_count"].select(MONTH, "review_count"),
        tables["monthly_spend_by_owner"].selectExpr(MONTH, "1 AS owners"),
        _status_metrics(tables["data_completeness"]),
    ]
    return scale_shuffle_partitions(_evaluate_checks(metric_dfs, [], policy))


def compute_household_totals(
    ledger: DataFrame, accounts: DataFrame, with_report: bool = False
) -> DataFrame:
    """Compute and materialize the totals for the household checks in one pass over the ledger.

    ``with_report`` also groups by category, for ``households.build_report_from_totals``.
    """
    is_spend = col("is_spend_target")
    keys = [
        *(households.report_keys() if with_report else [MONTH]),
        when(is_spend, coalesce("owner_scope", lit("unknown"))).alias("spend_owner"),
        "data_completeness_status",
    ]
    row_num = row_number().over(Window.partitionBy(DEDUP_KEY).orderBy(desc("run_id")))
    row_metrics = {
        "repeated_keys": (row_num == 2).cast("int"),
        **_defect_metrics(),
        **_category_spend_metrics(when(is_spend, col("amount_abs"))),
    }
    measures = households.report_measures() | {
        name: F.sum(name) for name in row_metrics
    }
    totals = households.aggregate_by_account(
        ledger.withColumns(row_metrics), accounts, keys, measures
    )
    return materialize_with_scaled_shuffle(totals)


def validate_households(
    totals: DataFrame, accounts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run the ten checks for every registered household, including those with no transactions."""
    sum_cols = [name for name in _METRIC_COLUMNS if name in totals.columns]
    monthly_totals = (
        totals.groupBy(HOUSEHOLD, MONTH)
        .agg(*sums(sum_cols), nullifzero(count_distinct("spend_owner")).alias("owners"))
        .withColumn("net_cashflow", col("income_amount") - col("real_spend_amount"))
    )
    metric_dfs = [
        accounts.select(HOUSEHOLD),
        monthly_totals,
        _status_metrics(totals, HOUSEHOLD),
    ]
    return scale_shuffle_partitions(
        _evaluate_checks(metric_dfs, [HOUSEHOLD], policy).drop("metric")
    )


def failed_checks(household_results: DataFrame) -> DataFrame:
    """Return each household's failed check IDs (at most ten) as a comma-separated string."""
    failed_ids = collect_list(when(col("status") == "FAIL", col("check_id")))
    joined_ids = array_join(sort_array(failed_ids), ",")
    return household_results.groupBy(HOUSEHOLD).agg(joined_ids.alias("failed_checks"))


def to_stored_results(results: DataFrame) -> DataFrame:
    """Format check results for storage, with a shared timestamp and a ``metric=value`` detail."""
    metric = col("metric")
    observed = col("observed")
    digits = observed.cast("bigint").cast("string")
    value = (
        when(metric == _MONTH_METRIC, overlay(digits, lit("-"), pos=5, len=0))
        .when(metric == _SHARE_METRIC, observed.cast("string"))
        .otherwise(digits)
    )
    return results.select(
        current_timestamp().alias("checked_at"),
        "check_id",
        "status",
        concat(metric, lit("="), value).alias("detail"),
    )


def from_stored_results(stored_results: DataFrame) -> DataFrame:
    """Parse stored check results, converting the observed values back to numbers."""
    metrics = {
        check_id: check.metric for check_id, check in checks(DEFAULT_POLICY).items()
    }
    metric = map_lookup("check_id", metrics)
    value = substring_index("detail", "=", -1)
    numeric_str = when(metric == _MONTH_METRIC, replace(value, lit("-"))).otherwise(
        value
    )
    return stored_results.select(
        "check_id",
        "status",
        metric.alias("metric"),
        numeric_str.cast("double").alias("observed"),
    )


@built_once
def _defect_metrics() -> dict[str, Column]:
    return {
        "inflow_expenses": (qa_issue() == INFLOW_AS_EXPENSE).cast("int"),
        "false_spend": (qa_issue() == NON_SPEND_AS_SPEND).cast("int"),
    }


def _category_spend_metrics(spend: Column) -> dict[str, Column]:
    """Return the spend metrics. A month with no amounts has a null ``known_spend`` and share."""
    is_unclassified = col("category_lv1").isin(OTHER_CATEGORY, UNCLASSIFIED_CATEGORY)
    return {
        "known_spend": spend,
        "unclassified": zeroifnull(when(is_unclassified, spend)),
    }


def _status_metrics(df: DataFrame, *group_cols: str) -> DataFrame:
    """Wrap the status in an array to distinguish a null status from rows of other metrics."""
    return df.select(*group_cols, array("data_completeness_status").alias("status"))


def _evaluate_checks(
    metric_dfs: Sequence[DataFrame], group_cols: Sequence[str], policy: Policy
) -> DataFrame:
    return (
        union_by_name(metric_dfs)
        .groupBy(*group_cols, MONTH, "status")
        .agg(*sums(_METRIC_COLUMNS))
        .groupBy(*group_cols)
        .agg(_check_results_array(policy).alias("verdicts"))
        .select(*group_cols, inline("verdicts"))
    )


@built_once
def _check_results_array(policy: Policy) -> Column:
    results = []
    for check_id, check in checks(policy).items():
        observed = check.observed.cast("double")
        status = when(check.meets(observed, check.limit), "PASS").otherwise(
            check.otherwise
        )
        fields = alias_columns(
            check_id=lit(check_id),
            status=status,
            metric=lit(check.metric),
            observed=observed,
        )
        results.append(struct(*fields))
    return array(*results)
