"""A Naive Bayes classifier for short texts with a few categorical features.

The model is a table of token counts per label, and rows are scored by joining against it, so there
is no limit on the number of labels or tokens. Counts and weights are integers, which makes
predictions deterministic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    exp,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from hearthbook.operators.joins import join_dimension
from hearthbook.sources.splits import materialize_with_scaled_shuffle

# Additive smoothing: the assumed vocabulary size and the pseudocount per token and label.
_VOCABULARY_SIZE = 2**16
_SMOOTHING = 0.03

# Log values are summed as fixed-point integers so the result is independent of summation order.
_FIXED_POINT_SCALE = 2**30

# A row's tokens and per-label scores are several times larger than its text.
_SCORING_EXPANSION = 4


def character_bigrams(*columns: str) -> Column:
    """Tokenise into distinct character bigrams, since Japanese has no spaces between words.

    Digits are dropped: they are receipt and branch numbers, which have no predictive value.
    """
    text = lower(concat_ws(" ", lit(""), *columns, lit("")))
    cleaned = regexp_replace(text, r"(?U)[\d\s]+", " ")
    return array_distinct(regexp_extract_all(cleaned, lit("(?=(..))"), 1))


def feature_tokens(weight: int = 1, **features: Column) -> Column:
    """Encode each feature as a ``name=value`` token, repeated ``weight`` times to upweight it."""
    tokens = array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )
    return flatten(array_repeat(tokens, weight))


def fit_and_predict(
    df: DataFrame, tokens: Column, label: str, training: Column
) -> DataFrame:
    """Train on the labelled rows that match ``training`` and predict ``label`` for the rest.

    Adds ``predicted`` and ``confidence``, both null if the training set is empty.
    ``df`` is read more than once, so pass a materialized DataFrame.
    """
    is_training = isnotnull(label) & training.eqNullSafe(True)
    examples = df.filter(is_training).select(
        col(label).alias("label"), tokens.alias("tokens")
    )
    # Append a null sentinel token so the same aggregation also counts the examples per label.
    exploded_token = explode(array_append("tokens", lit(None).cast("string"))).alias(
        "token"
    )
    occurrences = examples.select("label", exploded_token)
    token_counts = materialize_with_scaled_shuffle(
        occurrences.groupBy("token", "label").count()
    )
    label_stats = token_counts.groupBy("label").agg(
        F.sum(when(isnull("token"), col("count"))).alias("examples"),
        F.sum(when(isnull("token"), 0).otherwise(col("count"))).alias("label_tokens"),
    )
    majority_label, majority_prior = label_stats.agg(
        max_by("label", struct("examples", "label")),
        F.max("examples") / F.sum("examples"),
    ).first()

    # Many rows have the same tokens, so score each distinct token list only once.
    to_score = df.filter(~is_training).withColumn("_tokens", tokens)
    token_lists = to_score.select("_tokens").distinct()
    predictions = materialize_with_scaled_shuffle(
        _predict_labels(token_lists, token_counts, label_stats), _SCORING_EXPANSION
    )
    hashed = to_score.select(*df.columns, xxhash64("_tokens").alias("_profile"))
    return join_dimension(hashed, predictions, "_profile", "left").select(
        *df.columns,
        coalesce("predicted", lit(majority_label)).alias("predicted"),
        coalesce("confidence", lit(majority_prior)).alias("confidence"),
    )


def _predict_labels(
    token_lists: DataFrame, token_counts: DataFrame, label_stats: DataFrame
) -> DataFrame:
    """Return the top-scoring label for each token list, among labels seen with any of its tokens.

    The confidence is that label's probability after dividing the log scores by the square root of
    the token count. Overlapping bigrams are highly correlated, so unscaled scores are overconfident.
    """
    token_weight = (log1p(col("count") / _SMOOTHING) * _FIXED_POINT_SCALE).cast("long")
    unseen_log_prob = log(
        _SMOOTHING / (col("label_tokens") + _SMOOTHING * _VOCABULARY_SIZE)
    )
    score = (
        log("examples")
        + col("length") * unseen_log_prob
        + col("gain") / _FIXED_POINT_SCALE
    )
    shifted_score = col("score") - F.max("score").over(Window.partitionBy("_profile"))
    return (
        token_lists.select(
            xxhash64("_tokens").alias("_profile"),
            size("_tokens").alias("length"),
            col("_tokens").alias("token"),
        )
        .withColumn("token", explode("token"))
        .join(token_counts, "token")
        .groupBy("_profile", "length", "label")
        .agg(F.sum(token_weight).alias("gain"))
        .join(label_stats, "label")
        .withColumn("score", score)
        .withColumn(
            "odds",
            (exp(shifted_score / sqrt("length")) * _FIXED_POINT_SCALE).cast("long"),
        )
        .groupBy("_profile")
        .agg(
            max_by("label", struct("score", "label")).alias("predicted"),
            (_FIXED_POINT_SCALE / F.sum("odds")).alias("confidence"),
        )
    )
