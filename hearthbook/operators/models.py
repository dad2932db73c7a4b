"""Models trained on the ledger. Predictions are reported separately and never modify it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    floor,
    log2,
    lower,
    median,
    when,
)

from hearthbook.functions.dates import month_number
from hearthbook.functions.measures import total
from hearthbook.operators.classifier import (
    character_bigrams,
    fit_and_predict,
    feature_tokens,
)
from hearthbook.operators.review import get_latest_decisions
from hearthbook.sources.splits import (
    scale_shuffle_partitions,
    materialize_with_scaled_shuffle,
)
from hearthbook.vocabulary import (
    HOUSEHOLD,
    DEDUP_KEY,
    MONTH,
    OTHER_CATEGORY,
    UNCLASSIFIED_CATEGORY,
)


def suggest_categories(classified_df: DataFrame, train_before: date) -> DataFrame:
    """Predict each expense's category, training on source categories before ``train_before``.

    Rule-assigned categories are not used as labels, as the model would only reproduce the rules.
    """
    source_category = col("category_lv1_before")
    label = when(
        ~source_category.isin("", OTHER_CATEGORY, UNCLASSIFIED_CATEGORY),
        source_category,
    ).alias("known_category")
    expenses = classified_df.filter("is_spend_target").select(
        DEDUP_KEY,
        "txn_date",
        "merchant_raw",
        "description_raw",
        "source_type",
        "amount_abs",
        label,
    )
    categorical_tokens = feature_tokens(
        account=lower("source_type"), size=_amount_bucket()
    )
    suggestions = fit_and_predict(
        materialize_with_scaled_shuffle(expenses),
        tokens=concat(
            character_bigrams("merchant_raw", "description_raw"), categorical_tokens
        ),
        label="known_category",
        training=col("txn_date") < train_before,
    ).selectExpr(
        DEDUP_KEY, "known_category", "predicted AS suggested_category", "confidence"
    )
    return scale_shuffle_partitions(suggestions)


def predict_review_kinds(
    ledger: DataFrame, decisions: DataFrame, train_before: date
) -> DataFrame:
    """Predict the kind a reviewer would assign to each flagged row, training on past decisions."""
    feature_columns = (
        "description_raw",
        "source_type",
        "direction",
        "amount_abs",
        "review_reason",
    )
    flagged_df = (
        ledger.filter("needs_review_flag")
        .join(get_latest_decisions(decisions), DEDUP_KEY, "left")
        .selectExpr(
            DEDUP_KEY,
            "txn_date",
            *feature_columns,
            "transaction_kind AS current_kind",
            "decided_kind"
        )
    )
    # Upweight categorical features so the dozen or so description tokens do not dominate.
    categorical_tokens = feature_tokens(
        weight=3,
        size=_amount_bucket(),
        flow=array(lower("source_type"), lower("direction")),
        kind=col("current_kind"),
        reason=col("review_reason"),
        case=array("current_kind", "review_reason", lower("direction")),
    )
    predictions = fit_and_predict(
        materialize_with_scaled_shuffle(flagged_df),
        tokens=concat(character_bigrams("description_raw"), categorical_tokens),
        label="decided_kind",
        training=col("txn_date") < train_before,
    ).selectExpr(
        DEDUP_KEY,
        "current_kind",
        "decided_kind",
        "predicted AS predicted_kind",
        "confidence",
    )
    return scale_shuffle_partitions(predictions)


def forecast_spend(cashflow: DataFrame, month: date) -> DataFrame:
    """Forecast each household's spend in ``month`` as the median of its earlier months.

    Spend varies around a stable level, with outliers from rare large purchases and incomplete
    months. The median is robust to both, unlike the mean or the previous month's value.
    """
    months_back = month.year * 12 + month.month - month_number(MONTH)
    spend = col("real_spend_amount")
    return (
        cashflow.groupBy(HOUSEHOLD)
        .agg(
            count_if(months_back > 0).alias("history_months"),
            total(spend, where=months_back == 1).alias("last_month_spend"),
            total(spend, where=months_back == 0).alias("actual_spend"),
            median(when(months_back > 0, spend)).alias("forecast_spend"),
        )
        .filter("history_months > 0")
    )


def _amount_bucket() -> Column:
    return floor(log2(col("amount_abs") + 1))
