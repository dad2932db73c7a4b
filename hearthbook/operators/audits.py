"""Audits of deduplication and of the ingestion runs that introduce duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lead,
    row_number,
    sequence,
    struct,
    trim,
    when,
    zeroifnull,
)

from hearthbook.functions.measures import row_count, sums, total
from hearthbook.functions.transactions import PRINTED_FIELDS, has_id
from hearthbook.operators import canonical
from hearthbook.operators.groups import union_by_name
from hearthbook.operators.households import income, spend
from hearthbook.operators.joins import null_safe_anti_join
from hearthbook.policy import DEFAULT_POLICY, Policy
from hearthbook.vocabulary import DEDUP_KEY, MONTH

# Columns where a conflict between duplicates affects a report.
COMPARED_COLUMNS = (
    "amount_raw",
    "category_lv1",
    "direction",
    "source_name",
    "transaction_kind",
    "txn_date",
)

# Rows that share an id but differ in these columns are distinct transactions. Date and amount are
# excluded because they may be corrected.
IDENTITY_COLUMNS = ("source_name", "merchant_raw", "description_raw")


def count_rows_per_key(keyed: DataFrame) -> DataFrame:
    """Count the rows, rows with an id and distinct runs for each dedup key."""
    return keyed.groupBy(DEDUP_KEY).agg(
        row_count().alias("row_count"),
        count_if(has_id()).alias("rows_with_id"),
        count_distinct("run_id").alias("run_count"),
    )


def find_conflicting_duplicates(keyed: DataFrame) -> DataFrame:
    """Return keys whose duplicates conflict and the columns involved. Null counts as a value."""

    def name_if_conflicting(column: str) -> Column:
        partly_null = count(column).between(1, row_count() - 1)
        return when((F.min(column) != F.max(column)) | partly_null, column)

    versions = keyed.groupBy(DEDUP_KEY, *COMPARED_COLUMNS).agg(
        row_count().alias("row_count"), F.max("run_id").alias("run_id")
    )
    amount_abs = F.abs("amount_raw")
    return (
        versions.groupBy(DEDUP_KEY)
        .agg(
            concat_ws(",", *map(name_if_conflicting, COMPARED_COLUMNS)).alias(
                "conflicting_columns"
            ),
            F.sum("row_count").alias("row_count"),
            row_count().alias("version_count"),
            (F.max(amount_abs) - F.min(amount_abs)).alias("amount_spread"),
            F.max("run_id").alias("kept_run_id"),
        )
        .filter("version_count > 1")
    )


def find_unstable_ids(typed: DataFrame) -> DataFrame:
    """Return ids that occur with more than one combination of account, merchant and description."""
    identities = (
        typed.filter(has_id())
        .groupBy(trim("txn_id").alias("txn_id"), *IDENTITY_COLUMNS)
        .agg(
            row_count().alias("row_count"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
    )
    source_count = count_distinct("source_name")
    problem = (
        when(source_count > 2, "placeholder")
        .when(source_count == 2, "shared")
        .otherwise("reused")
    )
    return (
        identities.groupBy("txn_id")
        .agg(
            row_count().alias("identity_count"),
            F.sum("row_count").alias("row_count"),
            source_count.alias("source_count"),
            problem.alias("problem"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .filter("identity_count > 1")
    )


def lost_transactions(keyed: DataFrame) -> DataFrame:
    """Return transactions dropped by an id collision and not retained under any other key.

    An id with no letter or non-zero digit is a placeholder and does not identify a transaction, so
    its rows with a different date or amount are distinct transactions rather than corrections.
    """
    is_placeholder = ~col(DEDUP_KEY).rlike(r"[\p{L}1-9]")
    discriminator = when(is_placeholder, struct("txn_date", "amount_abs"))
    df = keyed.withColumn("apart", discriminator).drop(*canonical.DERIVED_COLUMNS)
    candidates = canonical.select_best_records(
        df, [DEDUP_KEY, *IDENTITY_COLUMNS, "apart"]
    )
    with_id = canonical.with_derived_columns(candidates).filter(has_id())
    dropped = null_safe_anti_join(
        with_id, canonical.deduplicate(candidates), PRINTED_FIELDS
    )
    return dropped.select(DEDUP_KEY, *PRINTED_FIELDS, "transaction_kind", "run_id")


def summarise_late_arrivals(
    keyed: DataFrame, runs: DataFrame, late_after_days: int = 31
) -> DataFrame:
    """Summarise delivered rows, first-seen keys and arrival lag for each run in ``runs``.

    Rows are pre-aggregated, so the window processes one row per key and run regardless of duplicates.
    """
    arrival_window = Window.partitionBy(DEDUP_KEY).orderBy("started_at", "run_id")
    lag_days = datediff(col("started_at").cast("date"), "first_date")
    deliveries = (
        keyed.groupBy(DEDUP_KEY, "run_id")
        .agg(row_count().alias("rows"), F.min("txn_date").alias("first_date"))
        .join(runs.select("run_id", "started_at"), "run_id")
        .select(
            "run_id",
            "rows",
            when(row_number().over(arrival_window) == 1, lag_days).alias("lag"),
        )
    )
    return (
        union_by_name([deliveries, runs.select("run_id")])
        .groupBy("run_id")
        .agg(
            total("rows").alias("delivered_rows"),
            count("lag").alias("new_keys"),
            count_if(col("lag") > late_after_days).alias("late_keys"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def find_stale_survivors(keyed: DataFrame, runs: DataFrame) -> DataFrame:
    """Return keys whose retained record has the highest run id but is not the most recently loaded."""
    per_run = canonical.select_best_values(
        keyed, [DEDUP_KEY, "run_id"], ["source_name", "txn_date"]
    )
    return (
        per_run.join(runs.select("run_id", "started_at"), "run_id", "left")
        .groupBy(DEDUP_KEY)
        .agg(
            F.max(struct("run_id", "started_at", "source_name", "txn_date")).alias(
                "kept"
            ),
            F.max(struct("started_at", "run_id")).alias("newest"),
        )
        .filter("kept.started_at < newest.started_at")
        .selectExpr(
            DEDUP_KEY,
            "kept.source_name",
            "kept.txn_date",
            "kept.run_id AS kept_run_id",
            "newest.run_id AS newest_run_id",
            "datediff(date(newest.started_at), date(kept.started_at)) AS days_behind",
        )
    )


def compute_restatements(
    keyed: DataFrame, runs: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute monthly income and spend as of each run in ``runs``, without rebuilding per run.

    A run's best record for a key is valid until a run with a higher id delivers the same key.
    Records are summed by month and validity interval, and only those sums are exploded across runs.
    Window partitions hold at most one row per run, and the run log does not grow with data volume.
    """
    run_log = runs.select(
        "run_id",
        row_number().over(Window.orderBy("started_at", "run_id")).alias("step"),
        row_count().over(Window.partitionBy()).cast("int").alias("final_step"),
    )
    per_run = canonical.select_best_records(
        keyed.drop(*canonical.DERIVED_COLUMNS), [DEDUP_KEY, "run_id"]
    )
    key_window = Window.partitionBy(DEDUP_KEY).orderBy("step")
    interval_totals = (
        canonical.classify(canonical.with_derived_columns(per_run), policy)
        .join(run_log, "run_id")
        .withColumn("holding_run", F.max("run_id").over(key_window))
        .filter("run_id = holding_run")
        .withColumn(
            "last_step", coalesce(lead("step").over(key_window) - 1, "final_step")
        )
        .groupBy(MONTH, "step", "last_step")
        .agg(income().alias("income_amount"), spend().alias("real_spend_amount"))
    )
    measure_cols = ["income_amount", "real_spend_amount"]
    prev_run_window = Window.partitionBy(MONTH).orderBy("step").rangeBetween(-1, -1)
    change = col("real_spend_amount") - zeroifnull(
        F.max("real_spend_amount").over(prev_run_window)
    )
    return (
        interval_totals.withColumn("step", explode(sequence("step", "last_step")))
        .groupBy(MONTH, "step")
        .agg(*sums(measure_cols))
        .withColumn("spend_change", change)
        .join(run_log, "step")
        .select("run_id", MONTH, *measure_cols, "spend_change")
    )
