"""Entry points for the batch refresh and its individual steps, each returning what it wrote.

Steps that need a build create a new one unless ``JobConfig.last_build`` is set. This also allows a
refresh to run step by step: rebuild, validate that build, then publish it.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit

from hearthbook.functions.choices import map_lookup
from hearthbook.operators import build_checks, canonical, gate, gold, gold_checks, loads
from hearthbook.operators.groups import union_by_name
from hearthbook.plans.batch import steps
from hearthbook.plans.books import DRY_RUN_CONFIG, PipelineContext, JobConfig
from hearthbook.sources.bundle import TableGroup
from hearthbook.sources.folders import materialize
from hearthbook.sources.warehouse import Warehouse
from hearthbook.vocabulary import BUILD_SUFFIX, BUILD_TABLE_GROUP

# When a job needs two builds, the earlier one uses only runs that started before this date.
EARLIER_BUILD_AS_OF = date(2026, 4, 1)


def manual_batch_refresh(
    spark: SparkSession,
    data_dir: str,
    setup: JobConfig = DRY_RUN_CONFIG,
    enforce_gate: bool = False,
) -> DataFrame:
    """Build, validate and cut over, then return monthly totals for each published table."""
    ctx = PipelineContext(spark, data_dir, setup)
    silver, silver_name = _get_silver_with_sql_name(ctx)
    published = steps.refresh(
        silver, ctx.warehouse, ctx.policy, enforce_gate, silver_name
    )
    fail_count = steps.failed_checks(ctx.warehouse)
    return gold_checks.summarise_tables_by_month(published).withColumn(
        "gate_fail_count", fail_count
    )


def gold_rebuild(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Rebuild the ledger and all Gold tables, and reconcile their monthly totals."""
    with _open_build(
        PipelineContext(spark, data_dir, replace(setup, last_build=False))
    ) as build:
        return gold_checks.reconcile_monthly_totals(build.tables)


def acceptance_gate(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Run the ten acceptance checks on the written tables and store the results."""
    ctx = PipelineContext(spark, data_dir, setup)
    with _open_build(ctx) as build:
        return gate.from_stored_results(
            steps.run_gate(build, ctx.warehouse, ctx.policy)
        )


def acceptance_gate_summary(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Run the acceptance gate and count the checks that failed, warned and passed."""
    ctx = PipelineContext(spark, data_dir, setup)
    with _open_build(ctx) as build:
        steps.run_gate(build, ctx.warehouse, ctx.policy)
        return ctx.warehouse.read(steps.GATE_SUMMARY_VIEW).drop("checked_at")


def publish_stable_names(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Point the stable views used by dashboards at the built tables, and describe each view."""
    ctx = PipelineContext(spark, data_dir, setup)
    with _open_build(ctx):
        return gold_checks.describe_published_tables(steps.cut_over(ctx.warehouse))


def val_schema_contract(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Validate the stored schemas against the schema contract that dashboards rely on."""
    ctx = PipelineContext(spark, data_dir, setup)
    with _open_build(ctx) as build:
        table_group = TableGroup(ctx.warehouse, BUILD_TABLE_GROUP)
        paths = {
            name: table_group.location(name + BUILD_SUFFIX, build.parts)
            for name in gold.TABLES
        }
        stored_tables = {name: spark.read.parquet(path) for name, path in paths.items()}
        return gold_checks.check_table_schemas(stored_tables)


def spend_positivity(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Check that spend metrics are non-negative, regardless of source sign conventions."""
    with _open_build(PipelineContext(spark, data_dir, setup)) as build:
        return gold_checks.check_spend_signs(build.tables)


def gold_build_diff(
    spark: SparkSession,
    data_dir: str,
    setup: JobConfig = DRY_RUN_CONFIG,
    as_of: date = EARLIER_BUILD_AS_OF,
) -> DataFrame:
    """Diff each Gold table of a new build against a baseline, without publishing anything.

    The baseline is the last build if ``setup.last_build`` is set, and otherwise a build of the
    runs that started before ``as_of``.
    """
    ctx = PipelineContext(spark, data_dir, setup)
    with ctx.warehouse.exclusive(steps.JOB):
        baseline = (
            steps.last_build(ctx.warehouse)
            if setup.last_build
            else _create_draft_build(ctx, as_of)
        )
        return build_checks.diff_gold_tables(
            baseline.tables, _create_draft_build(ctx).tables
        )


def gold_build_rollback(
    spark: SparkSession,
    data_dir: str,
    setup: JobConfig = DRY_RUN_CONFIG,
    as_of: date = EARLIER_BUILD_AS_OF,
) -> DataFrame:
    """Test a rollback: publish two builds, revert the second, and summarize the views at each step.

    The first build uses the runs that started before ``as_of`` and remains published afterwards.
    To roll back a production build, use the ``roll-back-gold`` command.
    """
    ctx = PipelineContext(spark, data_dir, setup)
    warehouse = ctx.warehouse
    build_numbers = {}
    snapshots = []
    metrics = _headline_metrics() | {steps.GATE_ALIAS: _is_failure()}

    def snapshot_metrics(stage: str) -> DataFrame:
        build_ids = warehouse.read(BUILD_TABLE_GROUP).select(
            explode("write_ids").alias("table", "build_id")
        )
        return materialize(
            _summarize_tables(warehouse, metrics)
            .join(build_ids, concat("name", lit(BUILD_SUFFIX)) == col("table"))
            .withColumns(
                {"stage": lit(stage), "build_no": map_lookup("build_id", build_numbers)}
            )
            .selectExpr("stage", "name AS table_name", "build_no", "row_count", "total")
        )

    with warehouse.exclusive(steps.JOB):
        for build_no, (stage, cutoff_date) in enumerate(
            [("first", as_of), ("second", None)], start=1
        ):
            build = _create_draft_build(ctx, cutoff_date)
            build_numbers[build.id] = build_no
            steps.publish(build, warehouse, ctx.policy)
            snapshots.append(snapshot_metrics(stage))
        TableGroup(warehouse, BUILD_TABLE_GROUP).roll_back()
        return union_by_name([*snapshots, snapshot_metrics("rolled_back")])


def stored_build_validation(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Count uncorrected, stale or corrupt records in a stored ledger and its Gold tables.

    Validates the last build if ``setup.last_build`` is set. Otherwise writes and validates three
    builds for comparison: ``repaired``, ``legacy`` (Silver as ingested) and ``mixed`` (the repaired
    ledger with the legacy Gold tables).
    """
    ctx = PipelineContext(spark, data_dir, setup)
    if setup.last_build:
        builds = {"published": steps.last_build(ctx.warehouse)}
    else:
        with ctx.warehouse.exclusive(steps.JOB):
            unrepaired = canonical.with_dedup_key(
                canonical.with_derived_columns(canonical.parse_txn_dates(ctx.silver))
            )
            repaired = _create_draft_build(ctx)
            legacy = steps.write_draft_build(unrepaired, ctx.warehouse)
        mixed = repaired._replace(tables=legacy.tables)
        builds = {"repaired": repaired, "legacy": legacy, "mixed": mixed}
    return union_by_name(
        build_checks.count_violations(build.ledger, build.tables, ctx.policy).select(
            lit(name).alias("build_name"), "*"
        )
        for name, build in builds.items()
    )


def warehouse_reopen(
    spark: SparkSession, data_dir: str, setup: JobConfig = DRY_RUN_CONFIG
) -> DataFrame:
    """Refresh, reopen the warehouse by path in a new session, and summarize each table and view."""
    ctx = PipelineContext(spark, data_dir, setup)
    if not setup.last_build:
        manual_batch_refresh(spark, data_dir, replace(setup, warehouse=ctx.warehouse))
    reopened = Warehouse(
        spark.newSession(), ctx.warehouse.root.path, f"reopened_{uuid4().hex}"
    )
    reopened.restore_names()
    metrics_by_layer = {
        "stage": dict.fromkeys(steps.STAGE_VIEWS, col("amount_abs")),
        "gold": _headline_metrics(BUILD_SUFFIX),
        "stable": _headline_metrics(),
        "gate": {
            steps.GATE_TABLE: _is_failure(),
            steps.GATE_SUMMARY_VIEW: col("fail_count"),
        },
    }
    return union_by_name(
        _summarize_tables(reopened, metrics).selectExpr(
            "name AS object_name", f"'{layer}' AS layer", "* EXCEPT (name)"
        )
        for layer, metrics in metrics_by_layer.items()
    )


@contextmanager
def _open_build(books: PipelineContext) -> Iterator[steps.Build]:
    with books.warehouse.exclusive(steps.JOB):
        if books.setup.last_build:
            build = steps.last_build(books.warehouse)
            TableGroup(books.warehouse, BUILD_TABLE_GROUP).reopen()
            yield build
        else:
            silver, silver_name = _get_silver_with_sql_name(books)
            yield steps.rebuild(silver, books.warehouse, books.policy, silver_name)


def _get_silver_with_sql_name(books: PipelineContext) -> tuple[DataFrame, str]:
    return books.verified("silver_transactions"), books.in_sql("silver_transactions")


def _create_draft_build(
    books: PipelineContext, as_of: date | None = None
) -> steps.Build:
    silver = (
        books.silver
        if as_of is None
        else loads.filter_as_of(books.silver, books.runs, as_of)
    )
    return steps.write_draft_build(
        canonical.build_classified(silver, books.policy), books.warehouse
    )


def _is_failure() -> Column:
    return col("status") == "FAIL"


def _headline_metrics(suffix: str = "") -> dict[str, Column]:
    return {name + suffix: col(table.headline) for name, table in gold.TABLES.items()}


def _summarize_tables(warehouse: Warehouse, metrics: dict[str, Column]) -> DataFrame:
    tables = {name: (warehouse.read(name), metric) for name, metric in metrics.items()}
    return build_checks.summarise_tables(tables)
