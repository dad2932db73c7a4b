from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from hearthbook.llm import exact_dedup
from hearthbook.llm.support import bloom
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    collect_doc_ids,
    get_executed_plan,
    generate_text,
    uses_python_udf,
)

ROWS = [
    *((doc_id, generate_text(doc_id % 40)) for doc_id in range(100)),
    *[
        (101, "Same Text"),
        (102, "sAME tEXT"),
        (103, "same  text"),
        (104, "É"),
        (105, "é"),
    ],
    *EDGE_CASE_ROWS,
]


def groups() -> dict[str, list]:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        ids_by_text[ascii_lower(text)].append(doc_id)
    return ids_by_text


def largest(members: list) -> int | None:
    return max((doc_id for doc_id in members if doc_id is not None), default=None)


@pytest.mark.parametrize("max_words", [1, bloom.MAX_WORDS])
def test_groups_are_exact_even_when_bloom_filter_is_saturated(spark, max_words):
    expected = Counter(
        (doc_id, largest(group), len(group), doc_id == largest(group), digest)
        for text, group in groups().items()
        for digest in [sha256(text.encode()).hexdigest()]
        for doc_id in group
    )
    groups_df = exact_dedup.find_duplicate_groups(
        documents(spark, ROWS), max_words=max_words
    )
    assert Counter(map(tuple, groups_df.collect())) == expected


def test_drop_duplicates_keeps_one_unchanged_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduped_df = exact_dedup.drop_duplicates(docs)
    assert Counter(collect_doc_ids(deduped_df)) == Counter(
        map(largest, groups().values())
    )
    assert deduped_df.columns == docs.columns and not uses_python_udf(deduped_df)


def test_unique_values_pass_bloom_filter_without_shuffle(spark):
    df = spark.range(20_000).select((col("id") % 19_000).alias("value"))
    unique_df, candidates_df = bloom.split(
        df, "value", bloom.build_duplicate_filter(df, "value", 20_000)
    )
    assert unique_df.filter("value < 1000").isEmpty()
    assert 2000 <= candidates_df.count() < 2050
    assert "hashpartitioning" not in get_executed_plan(unique_df)


def test_empty_input_returns_no_groups(spark):
    assert exact_dedup.find_duplicate_groups(documents(spark, [])).isEmpty()
