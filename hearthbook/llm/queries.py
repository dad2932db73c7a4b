"""Queries that run each corpus operator on a full input table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, lit, sha2, size

from hearthbook.llm import (
    embedding_dedup,
    exact_dedup,
    language_id,
    language_model,
    mixing,
    packing,
    personal_data,
    quality,
    secret_scan,
    simhash,
)
from hearthbook.llm.support.spans import listed, filter_by_kind
from hearthbook.sources.inputs import InputReader

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)

# Below 0.5 because dropping a good document costs more than keeping a poor one.
MIN_GOOD_SCORE = 0.3

# DuckDB SQL equivalent of ``exact_copies``.
EXACT_DUPLICATES_SQL = """
    SELECT
        doc_id,
        max(doc_id) OVER same_text AS keep_id,
        count(*) OVER same_text AS group_size,
        doc_id = max(doc_id) OVER same_text AS kept,
        sha256(lowered) AS text_sha256
    FROM (
        SELECT doc_id, translate(
            ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS lowered
        FROM documents
    )
    WINDOW same_text AS (PARTITION BY lowered)
"""


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(InputReader(spark, data_dir).location(table).path)


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate embeddings within each label at a cosine similarity threshold of 0.93.

    Return each embedding's links, its duplicate group and whether it is kept.
    """
    return embedding_dedup.find_near_duplicate_groups(
        read_table(spark, data_dir, "embeddings")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a reweighted, corpus-sized mix."""
    return mixing.compute_document_usage(
        read_table(spark, data_dir), mixing.round_robin_weights(*SOURCE_WEIGHTS)
    )


def simhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and near-duplicate group (Hamming distance up to 4)."""
    hex_fingerprint = format_string("%016x", "fingerprint")
    return simhash.near_copy_groups(read_table(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    return exact_dedup.find_duplicate_groups(read_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one of seven folds from training."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = language_model.fit(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.lexicon.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, with counts and a digest of the generic rule matches."""
    findings = secret_scan.redact(read_table(spark, data_dir))
    return _build_span_report(
        findings, "secrets", [rule.kind for rule in secret_scan.GENERIC_RULES]
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII entities, with counts and a digest, and its sensitive terms."""
    findings = personal_data.sanitise(read_table(spark, data_dir))
    return _build_span_report(findings, "spans", personal_data.ENTITY_KINDS)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    return language_id.identify_language(
        docs, language_id.fit(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one of five folds."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = quality.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int")
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def sequence_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document pieces to 2,048-word sequences, with near-duplicates in separate ones."""
    docs = read_table(spark, data_dir)
    return packing.compute_placements(
        docs, cluster=simhash.find_near_duplicate_clusters(docs)
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _build_span_report(
    findings: DataFrame, spans_col: str, base_kinds: list[str]
) -> DataFrame:
    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(spans_col, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(listed(filter_by_kind(spans_col, *base_kinds)), 256).alias("base_sha256"),
        listed(spans_col).alias("spans"),
    )
