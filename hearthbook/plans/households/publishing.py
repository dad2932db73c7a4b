"""Publish monthly reports for households that pass the acceptance gate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from hearthbook.functions.measures import total
from hearthbook.operators import gate, households
from hearthbook.operators.groups import union_by_name
from hearthbook.policy import DEFAULT_POLICY, Policy
from hearthbook.sources.tables import OverwriteTable, empty_dataframe
from hearthbook.sources.warehouse import Warehouse
from hearthbook.vocabulary import HOUSEHOLD, MONTH

JOB = "households"

REPORT_TABLE = "household_monthly_report"
GATE_TABLE = "household_acceptance_gate"
HELD_TABLE = "household_held"
PUBLISHED_TABLE = "household_published"


def publish(
    ledger: DataFrame,
    accounts: DataFrame,
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite the published months of every household that passes all checks.

    Failing households keep their previously published rows and are recorded in the held table. The
    update is atomic and can be reverted with ``roll_back``. Returns the decision per household.
    """
    with warehouse.exclusive(JOB):
        totals = gate.compute_household_totals(ledger, accounts, with_report=True)
        report_draft, gate_draft = warehouse.draft_all(
            {
                REPORT_TABLE: households.build_report_from_totals(totals),
                GATE_TABLE: gate.validate_households(totals, accounts, policy),
            }
        ).values()
        report_draft.commit()
        gate_draft.commit()
        failures = gate.failed_checks(gate_draft.rows)
        held = warehouse.replace(HELD_TABLE, failures.filter("failed_checks != ''"))
        return _decisions(
            failures, _publish_passing_households(report_draft.rows, held, warehouse)
        )


def roll_back(warehouse: Warehouse) -> DataFrame:
    """Restore the previous version of the published table."""
    with warehouse.exclusive(JOB):
        return OverwriteTable(warehouse, PUBLISHED_TABLE).roll_back()


def _publish_passing_households(
    candidates: DataFrame, held: DataFrame, warehouse: Warehouse
) -> DataFrame:
    table = OverwriteTable(warehouse, PUBLISHED_TABLE)
    passing = candidates.join(held, HOUSEHOLD, "left_anti")
    if not table.versions:
        # Write an empty initial version so the first publish can also be rolled back.
        table.replace(empty_dataframe(warehouse.spark, candidates.schema))
        return table.replace(passing)
    current = table.reopen()
    updated = union_by_name([passing, current.join(held, HOUSEHOLD, "left_semi")])
    # Skip no-op writes, which would make the rollback version identical to the current one.
    return (
        current
        if _symmetric_difference(current, updated).isEmpty()
        else table.replace(updated)
    )


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows found on only one side, rounding doubles to ignore summation-order error."""
    rounded = [
        F.round(name, 4) if dtype == "double" else name for name, dtype in left.dtypes
    ]
    return union_by_name([left, right]).groupBy(*rounded).count().filter("count = 1")


def _decisions(failures: DataFrame, published: DataFrame) -> DataFrame:
    failed_checks = F.max("failed_checks")
    return (
        union_by_name([failures, published])
        .groupBy(HOUSEHOLD)
        .agg(
            when(failed_checks == "", "published").otherwise("held").alias("decision"),
            failed_checks.alias("failed_checks"),
            count(MONTH).alias("published_months"),
            total("real_spend_amount").alias("published_spend"),
        )
    )
