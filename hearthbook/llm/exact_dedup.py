"""Exact deduplication using a two-pass Bloom filter to avoid shuffling unique rows.

The first pass sets the bits for each text's hash and retains those set more than once. The second
pass probes these bits. Rows that miss are unique and skip the shuffle. Only the remaining
candidates are grouped by their full SHA-256, which also eliminates the filter's false positives.

Texts are duplicates if they are identical after ASCII lower-casing. Null is treated as empty, and
texts are hashed without truncation. The largest id in each group is kept, with null ids sorting
lowest. Empty input produces empty output. Other columns are preserved, regardless of their names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, lit, struct, to_json, xxhash64

from hearthbook.llm.support import bloom
from hearthbook.llm.support.text import content_digest
from hearthbook.operators.groups import first_per_group, with_group_summary
from hearthbook.sources.folders import materialize


def find_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    max_words: int = bloom.MAX_WORDS,
) -> DataFrame:
    """Return each input row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Identical rows all count towards ``group_size``, and are all marked ``kept`` if their id equals
    ``keep_id``.
    """
    hashed_df = materialize(
        docs.select(col(doc_id).alias("id"), content_digest(text).alias("text_sha256"))
    )
    unique_df, candidates_df = _split_duplicate_candidates(hashed_df, max_words)
    singletons_df = unique_df.withColumns(
        {"keep_id": col("id"), "group_size": lit(1).cast("long")}
    )
    aggs = {"keep_id": F.max("id"), "group_size": count("*")}
    return singletons_df.unionByName(
        with_group_summary(candidates_df, ["text_sha256"], "id", aggs)
    ).select(
        col("id").alias(doc_id),
        "keep_id",
        "group_size",
        equal_null("id", "keep_id").alias("kept"),
        "text_sha256",
    )


def drop_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    max_words: int = bloom.MAX_WORDS,
) -> DataFrame:
    """Return exactly one unchanged row per distinct text, even if entire rows are duplicated."""
    hashed_df = docs.select(
        struct("*").alias("row"), content_digest(text).alias("text_sha256")
    )
    unique_df, candidates_df = _split_duplicate_candidates(hashed_df, max_words)
    order_by = [col("row")[doc_id].desc_nulls_last(), xxhash64(to_json("row"))]
    return unique_df.unionByName(
        first_per_group(candidates_df, ["text_sha256"], order_by)
    ).select("row.*")


def _split_duplicate_candidates(
    hashed_df: DataFrame, max_words: int
) -> tuple[DataFrame, DataFrame]:
    duplicate_filter = bloom.build_duplicate_filter(
        hashed_df, "text_sha256", hashed_df.count(), max_words
    )
    return bloom.split(hashed_df, "text_sha256", duplicate_filter, max_words)
