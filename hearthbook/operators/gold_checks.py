"""Data quality checks on the stored Gold tables, which are keyed by their published names."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from hearthbook.functions.measures import row_count, total
from hearthbook.operators import gold
from hearthbook.operators.groups import union_by_name
from hearthbook.sources.schemas import DASHBOARD_TABLES
from hearthbook.vocabulary import (
    BUILD_SUFFIX,
    MONTH,
    OTHER_CATEGORY,
    UNCLASSIFIED_CATEGORY,
)

# The user-facing spend column of each Gold table.
_SPEND_COLUMNS = {
    "monthly_cashflow": "real_spend_amount",
    "monthly_savings_estimate": "real_spend_amount",
    "monthly_spend_by_category": "spend_amount",
    "monthly_spend_by_owner": "spend_amount",
    "review_queue_detail": "amount_abs",
}


def recompute_cashflow(cashflow: DataFrame) -> DataFrame:
    """Recompute monthly net cashflow and flag mismatches with the stored value."""
    recomputed = col("income_amount") - col("real_spend_amount")
    mismatch = (col("net_cashflow") != recomputed).eqNullSafe(True)
    return cashflow.withColumns(
        {"recomputed_net": recomputed, "mismatch": mismatch}
    ).orderBy(MONTH)


def check_table_schemas(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check each dashboard column's name, type and position against the expected schema."""
    results = []
    for table, schema in DASHBOARD_TABLES.items():
        expected = [(field.name, field.dataType.simpleString()) for field in schema]
        for idx, (column, data_type) in enumerate(tables[table].dtypes):
            results.append(
                {
                    "table_name": table + BUILD_SUFFIX,
                    "column_no": pa.scalar(idx + 1, pa.int32()),
                    "column_name": column.lower(),
                    "data_type": data_type,
                    "as_expected": expected[idx : idx + 1]
                    == [(column.lower(), data_type)],
                }
            )
    return tables["monthly_cashflow"].sparkSession.createDataFrame(
        pa.Table.from_pylist(results)
    )


def check_spend_signs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the negative and null spend values in each Gold table, and report the minimum."""
    return union_by_name(
        tables[name].agg(
            lit(name).alias("table_name"),
            row_count().alias("row_count"),
            count_if(col(spend_col) < 0).alias("negative_count"),
            count_if(isnull(spend_col)).alias("null_count"),
            F.min(spend_col).alias("min_value"),
        )
        for name, spend_col in _SPEND_COLUMNS.items()
    )


def describe_published_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the target table, column names and row count for each published name."""
    return union_by_name(
        df.agg(
            lit(name).alias("published_name"),
            lit(name + BUILD_SUFFIX).alias("target_name"),
            lit(",".join(sorted(df.columns))).alias("column_names"),
            row_count().alias("row_count"),
        )
        for name, df in tables.items()
    )


def reconcile_monthly_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the monthly totals of all seven Gold tables side by side for reconciliation."""
    exprs_by_table = {
        "monthly_savings_estimate": ["estimated_savings"],
        "monthly_spend_by_category": ["spend_amount AS category_spend"],
        "monthly_spend_by_owner": ["spend_amount AS owner_spend"],
        "data_completeness": ["row_count AS ledger_rows"],
        "review_queue_count": ["review_count"],
        "review_queue_detail": ["1 AS review_detail_rows"],
    }
    metric_dfs = [
        tables[name].selectExpr(MONTH, *exprs) for name, exprs in exprs_by_table.items()
    ]
    return _combine_with_cashflow(
        tables["monthly_cashflow"], metric_dfs, as_stored=["estimated_savings"]
    )


def build_monthly_overview(
    tables: Mapping[str, DataFrame], **dfs_to_count: DataFrame
) -> DataFrame:
    """Combine monthly cashflow, key metrics of other tables and row counts of ``dfs_to_count``."""

    def select_spend(table: str, condition: Column, name: str) -> DataFrame:
        return (
            tables[table]
            .filter(condition)
            .select(MONTH, col("spend_amount").alias(name))
        )

    is_unclassified = col("category_lv1").isin(OTHER_CATEGORY, UNCLASSIFIED_CATEGORY)
    metric_dfs = [
        select_spend(
            "monthly_spend_by_owner", col("owner_scope") == "family", "family_spend"
        ),
        select_spend(
            "monthly_spend_by_category", is_unclassified, "unclassified_spend"
        ),
        tables["data_completeness"].selectExpr(MONTH, "row_count AS ledger_rows"),
        tables["review_queue_count"].select(MONTH, "review_count"),
        *(df.selectExpr(MONTH, f"1 AS {name}") for name, df in dfs_to_count.items()),
    ]
    return _combine_with_cashflow(tables["monthly_cashflow"], metric_dfs)


def summarise_tables_by_month(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and sum the primary measure per Gold table and month."""
    measure_values = union_by_name(
        tables[name].select(
            lit(name).alias("published_name"),
            MONTH,
            col(spec.headline).cast("double").alias("figure"),
        )
        for name, spec in gold.TABLES.items()
    )
    return measure_values.groupBy("published_name", MONTH).agg(
        row_count().alias("row_count"), total("figure").alias("total")
    )


def _combine_with_cashflow(
    cashflow: DataFrame, metric_dfs: Sequence[DataFrame], as_stored: Sequence[str] = ()
) -> DataFrame:
    """Add monthly metric totals to the cashflow rows, defaulting to 0 unless in ``as_stored``."""
    combined = union_by_name([cashflow.withColumn("listed", lit(True)), *metric_dfs])
    passthrough = {*cashflow.columns, "listed", *as_stored}
    aggs = [
        (F.max if name in passthrough else total)(name).alias(name)
        for name in combined.columns[1:]
    ]
    return combined.groupBy(MONTH).agg(*aggs).filter("listed").drop("listed")
