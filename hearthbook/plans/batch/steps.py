"""The three steps of the batch refresh, and the entry point that runs them in order.

A build consists of the classified rows, the seven Gold tables and their acceptance gate results.
It is written under one ID and published atomically, so an interrupted refresh is safe to rerun.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from hearthbook.operators import canonical, gate, gold
from hearthbook.policy import DEFAULT_POLICY, Policy
from hearthbook.sources import schemas
from hearthbook.sources.bundle import TableGroup, ManifestEntry
from hearthbook.sources.parallel import run_in_parallel
from hearthbook.sources.warehouse import Warehouse
from hearthbook.vocabulary import BUILD_SUFFIX, BUILD_TABLE_GROUP, CLASSIFIED_TABLE

JOB = "batch_refresh"

STAGE_VIEWS = [
    f"canonical_{name}{BUILD_SUFFIX}"
    for name in ("typed", "deduped", "reclassified", "qa")
]

GATE_ALIAS = "acceptance_gate"
GATE_TABLE = GATE_ALIAS + BUILD_SUFFIX
GATE_SUMMARY_VIEW = f"{GATE_TABLE}_summary"
REJECTED_GATE_TABLE = "rejected_build_gate"

_log = logging.getLogger(__name__)


class GateFailedError(RuntimeError):
    """Raised when the acceptance gate is enforced and at least one check fails."""


class Build(NamedTuple):
    """A stored ledger and its Gold tables, which are keyed by stable name."""

    ledger: DataFrame
    tables: dict[str, DataFrame]
    parts: dict[str, ManifestEntry]

    @property
    def id(self) -> str:
        """The write ID under which the build's tables are stored."""
        return self.parts[CLASSIFIED_TABLE].write_id


def write_draft_build(ledger: DataFrame, warehouse: Warehouse) -> Build:
    """Write the ledger, including any audit columns, and the Gold tables without publishing them.

    Silver is scanned and shuffled once to produce the ledger. Each Gold table then reads only the
    ledger columns it needs.
    """
    table_group = TableGroup(warehouse, BUILD_TABLE_GROUP)
    build_id = table_group.new_write_id()
    manifest = table_group.draft({CLASSIFIED_TABLE: ledger}, build_id)
    stored_ledger = table_group.read(CLASSIFIED_TABLE, manifest)
    tables = {
        name + BUILD_SUFFIX: table.build(stored_ledger)
        for name, table in gold.TABLES.items()
    }
    return _read_build(table_group, manifest | table_group.draft(tables, build_id))


def rebuild(
    silver: DataFrame,
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    silver_name: str | None = None,
) -> Build:
    """Replace the ledger and the seven Gold tables, and create the canonical stage views."""
    schemas.validate_schema("Silver", silver.schema, schemas.SILVER)
    build = write_draft_build(canonical.build_classified(silver, policy), warehouse)
    TableGroup(warehouse, BUILD_TABLE_GROUP).publish(build.parts)
    create_persistent_stage_views(silver, silver_name, warehouse, policy)
    return build


def last_build(warehouse: Warehouse) -> Build:
    """Return the currently published build, which may have been written by another session."""
    table_group = TableGroup(warehouse, BUILD_TABLE_GROUP)
    return _read_build(table_group, table_group.parts())


def create_persistent_stage_views(
    silver: DataFrame, silver_name: str | None, warehouse: Warehouse, policy: Policy
) -> None:
    """Create persistent views for the canonical stages, such as ``canonical_deduped_v2``.

    Three of the views read from the build. The typed stage is as large as Silver, so it is not
    materialized and instead queries ``silver_name``, Silver's SQL identifier. If ``silver_name``
    is None, the typed view is only a session-scoped temporary view.
    """
    typed_view, *downstream_views = STAGE_VIEWS
    queries = dict(
        zip(
            downstream_views,
            canonical.build_stages_sql(warehouse.full_name(CLASSIFIED_TABLE)),
        )
    )
    if silver_name is None:
        create_temp_stage_views(silver, policy)
    else:
        queries[typed_view] = canonical.build_typed_sql(silver_name, policy)
    run_in_parallel(
        warehouse.spark, queries, lambda name: warehouse.keep_view(name, queries[name])
    )


def create_temp_stage_views(silver: DataFrame, policy: Policy = DEFAULT_POLICY) -> None:
    """Register the four canonical stages as temporary views over Silver. No warehouse is needed."""
    ledger = canonical.build_ledger(silver, policy)
    upstream_stages = canonical.typed(silver, policy), canonical.build_deduped(
        silver, policy
    )
    for name, df in zip(
        STAGE_VIEWS, [*upstream_stages, ledger, canonical.with_qa_issue(ledger)]
    ):
        df.createOrReplaceTempView(name)


def run_gate(
    build: Build, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Validate the published build, replace its gate results and summary, and return the results."""
    gate_results = TableGroup(warehouse, BUILD_TABLE_GROUP).amend(
        GATE_TABLE, _evaluate_gate(build, policy)
    )
    _create_gate_summary_view(warehouse)
    return gate_results


def failed_checks(warehouse: Warehouse) -> Column:
    """Return the number of failed checks in the stored gate results as a scalar subquery."""
    return warehouse.read(GATE_SUMMARY_VIEW).select("fail_count").scalar()


def cut_over(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Point the stable views at the built tables and return the seven Gold views.

    A legacy table with the same name as a view is renamed, not dropped, so it can be restored.
    """

    def create_alias_view(name: str) -> DataFrame:
        warehouse.keep_view(
            name, f"SELECT * FROM {warehouse.full_name(name + BUILD_SUFFIX)}"
        )
        return warehouse.read(name)

    if warehouse.has(GATE_TABLE):
        create_alias_view(GATE_ALIAS)
    return run_in_parallel(warehouse.spark, gold.TABLES, create_alias_view)


def publish(
    build: Build,
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    enforce_gate: bool = False,
) -> dict[str, DataFrame]:
    """Validate a draft build, publish it together with its gate results, and cut over to it.

    The gate is advisory unless ``enforce_gate`` is set. In that case a failing build writes its
    results to ``REJECTED_GATE_TABLE`` and raises ``GateFailedError``, leaving the previous build
    published.
    """
    table_group = TableGroup(warehouse, BUILD_TABLE_GROUP)
    gate_manifest = table_group.draft(
        {GATE_TABLE: _evaluate_gate(build, policy)}, build.id
    )
    if enforce_gate:
        gate_results = table_group.read(GATE_TABLE, gate_manifest)
        if failures := gate_results.filter("status = 'FAIL'").take(
            len(gate.checks(policy))
        ):
            warehouse.replace(REJECTED_GATE_TABLE, gate_results)
            raise GateFailedError(
                ", ".join(f"{row.check_id} ({row.detail})" for row in failures)
            )
    _log.info("Showing build %s and its verdicts in %s", build.id, warehouse.name)
    table_group.publish(build.parts | gate_manifest)
    _create_gate_summary_view(warehouse)
    return cut_over(warehouse)


def refresh(
    silver: DataFrame,
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    enforce_gate: bool = False,
    silver_name: str | None = None,
) -> dict[str, DataFrame]:
    """Build, validate and cut over under an exclusive lock, and return the published Gold views."""
    schemas.validate_schema("Silver", silver.schema, schemas.SILVER)
    with warehouse.exclusive(JOB):
        _log.info("Building the ledger and Gold in %s", warehouse.name)
        build = write_draft_build(canonical.build_classified(silver, policy), warehouse)
        published = publish(build, warehouse, policy, enforce_gate)
        create_persistent_stage_views(silver, silver_name, warehouse, policy)
        return published


def roll_back(warehouse: Warehouse) -> None:
    """Atomically roll back the ledger, Gold tables and gate results to the previous build."""
    with warehouse.exclusive(JOB):
        TableGroup(warehouse, BUILD_TABLE_GROUP).roll_back()


def _read_build(table_group: TableGroup, manifest: dict[str, ManifestEntry]) -> Build:
    tables = {
        name: table_group.read(name + BUILD_SUFFIX, manifest) for name in gold.TABLES
    }
    return Build(table_group.read(CLASSIFIED_TABLE, manifest), tables, manifest)


def _evaluate_gate(build: Build, policy: Policy) -> DataFrame:
    return gate.to_stored_results(
        gate.validate_build(build.ledger, build.tables, policy)
    )


def _create_gate_summary_view(warehouse: Warehouse) -> None:
    counts = ", ".join(
        f"count_if(status = '{s}') AS {s.lower()}_count" for s in gate.STATUSES
    )
    warehouse.keep_view(
        GATE_SUMMARY_VIEW,
        f"SELECT checked_at, {counts} FROM {warehouse.full_name(GATE_TABLE)} GROUP BY checked_at",
    )
