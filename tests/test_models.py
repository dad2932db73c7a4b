"""Compare approximate aggregates with exact values and evaluate models on holdout data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from statistics import mean, median

import pytest
from pyspark.sql.functions import array, col, concat, lit, trim, when

from hearthbook.operators import models
from hearthbook.operators.classifier import fit_and_predict
from hearthbook.plans.books import PipelineContext
from hearthbook.plans.models import queries
from hearthbook.vocabulary import DEDUP_KEY
from tests.compare import assert_same_rows, collect_rows, run_sql_file

MARCH = date(2026, 3, 1)


def accuracy(rows, prediction_col: str, label_col: str) -> float:
    return mean(
        row[prediction_col] == row[label_col]
        for row in rows
        if row[label_col] is not None
    )


@pytest.fixture(params=["sf0.1", "messy"])
def data_dir(request, samples, messy_dir) -> str:
    return messy_dir if request.param == "messy" else str(samples / request.param)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    amounts = defaultdict(list)
    for row in run_sql_file("canonical_reclassified", data_dir):
        if row["is_spend_target"] and row["amount_abs"] is not None:
            amounts[row["year_month"], row["category_lv1"]].append(row["amount_abs"])
    estimates = queries.approx_spend_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.txn_count for row in estimates} == {
        k: len(v) for k, v in amounts.items()
    }
    for row in estimates:
        values = sorted(amounts[row[:2]])
        tolerance = 0.005 * row.txn_count + 1
        for quantile, estimate in zip([0.5, 0.9, 0.99], [row.p50, row.p90, row.p99]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.txn_count
                <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows_by_month = defaultdict(list)
    for row in run_sql_file("keyed_copies", data_dir):
        rows_by_month[row["year_month"]].append(row)
        rows_by_month["all"].append(row)
    estimates = queries.approx_duplicate_factor(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (m, len(r)) for m, r in rows_by_month.items()
    )
    for actual in estimates:
        estimate_by_column = {
            DEDUP_KEY: actual.key_estimate,
            "merchant_raw": actual.merchant_estimate,
        }
        for column, estimate in estimate_by_column.items():
            exact = len(
                {row[column] for row in rows_by_month[actual.year_month]} - {None}
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)
        assert actual.duplicate_factor == actual.row_count / actual.key_estimate


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.6), ("sf0.1", 0.8)])
def test_category_model_meets_minimum_holdout_accuracy(spark, samples, scale, least):
    rows = queries.category_suggestion_model(spark, str(samples / scale)).collect()
    assert accuracy(rows, "suggested_category", "known_category") >= least
    assert all(0 < row.confidence <= 1 for row in rows)


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.7), ("sf0.1", 0.85)])
def test_review_model_meets_minimum_holdout_accuracy(spark, samples, scale, least):
    rows = queries.review_kind_model(spark, str(samples / scale)).collect()
    model_accuracy = accuracy(rows, "predicted_kind", "decided_kind")
    assert model_accuracy >= least and model_accuracy > accuracy(
        rows, "current_kind", "decided_kind"
    )


def test_suggests_category_for_every_expense_outside_training_set(spark, messy_dir):
    expected, training_labels = [], set()
    for row in run_sql_file("judged_transactions", messy_dir):
        label = (
            None
            if row["category_lv1"] in ("", "その他", "未分類")
            else row["category_lv1"]
        )
        if row["new_spend"] and label is not None and row["txn_date"] < MARCH:
            training_labels.add(label)
        elif row["new_spend"]:
            expected.append((row[DEDUP_KEY], label))
    rows = queries.category_suggestion_model(spark, messy_dir).collect()
    assert_same_rows([row[:2] for row in rows], expected)
    assert {row.suggested_category for row in rows} <= training_labels


def test_suggestions_are_independent_of_holdout_labels_and_row_order(spark, sample_dir):
    classified_df = PipelineContext(spark, sample_dir).classified
    label_col = "category_lv1_before"
    relabelled_df = classified_df.repartition(5).withColumn(
        label_col, when(col("txn_date") >= MARCH, "leaked").otherwise(col(label_col))
    )
    baseline, actual = (
        collect_rows(
            models.suggest_categories(df, MARCH),
            DEDUP_KEY,
            "suggested_category",
            "confidence",
        )
        for df in (classified_df, relabelled_df)
    )
    assert baseline == actual


def test_holdout_decisions_do_not_leak_into_predictions(spark, messy_dir):
    ctx = PipelineContext(spark, messy_dir)
    holdout_keys = ctx.ledger.filter(col("txn_date") >= MARCH).select(DEDUP_KEY)
    training_decisions = ctx.decisions.join(
        holdout_keys, trim("txn_id") == col(DEDUP_KEY), "left_anti"
    )
    baseline, actual = (
        collect_rows(
            models.predict_review_kinds(ctx.ledger, decisions, MARCH).drop(
                "decided_kind"
            )
        )
        for decisions in (ctx.decisions, training_decisions)
    )
    assert baseline and baseline == actual


def test_predicts_rare_labels_at_high_cardinality(spark):
    df = spark.range(40_000).selectExpr("id", "string(id % 20000) AS label")
    tokens = array("label", concat("label", lit("a")), concat("label", lit("b")))
    predictions = fit_and_predict(df, tokens, "label", col("id") < 20_000).collect()
    assert (
        len(predictions) == 20_000 and accuracy(predictions, "predicted", "label") == 1
    )


@pytest.mark.parametrize(
    ("examples", "expected"), [(0, (None, None)), (2, ("only", 1.0))]
)
def test_handles_empty_or_single_class_training_set(spark, examples, expected):
    df = spark.range(3).selectExpr("id", "'only' AS label")
    predictions = fit_and_predict(df, array("label"), "label", col("id") < examples)
    assert collect_rows(predictions, "predicted", "confidence") == [expected] * (
        3 - examples
    )


def test_forecast_beats_previous_month_baseline(spark, samples):
    input_dir = str(samples / "sf0.1")
    spend = defaultdict(dict)
    for row in run_sql_file("household_monthly_report", input_dir):
        spend[row["household_id"]][row["year_month"]] = row["real_spend_amount"]
    expected = [
        (
            household,
            len(history),
            months.get("2026-02", 0),
            months.get("2026-03", 0),
            median(history),
        )
        for household, months in spend.items()
        if (
            history := [amount for month, amount in months.items() if month < "2026-03"]
        )
    ]
    rows = queries.household_spend_forecast(spark, input_dir).collect()
    assert_same_rows(rows, expected)

    def median_absolute_error(column: str) -> float:
        return median(abs(row[column] - row.actual_spend) for row in rows)

    assert median_absolute_error("forecast_spend") < median_absolute_error(
        "last_month_spend"
    )
