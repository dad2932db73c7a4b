import re
from collections import Counter

import numpy as np
import pytest

from hearthbook.llm import mixing
from hearthbook.llm.support.splitting_tree import assign_blocks_to_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_doc_ids,
    get_executed_plan,
    generate_text,
    uses_python_udf,
    split_words,
)

SMALL_SHARDS = mixing.MixConfig(block_words=20, blocks_per_shard=25)

# The sources contain 2,000, 200, 100 and 700 words, with weights 1, 2, 3 and 1.
SOURCES = ["Web"] * 200 + ["books"] * 20 + ["code"] * 10 + [None] * 70
ROWS = [
    (doc_id, generate_text(doc_id, 10), None, source)
    for doc_id, source in enumerate(SOURCES)
]


@pytest.fixture(scope="module")
def usage(spark) -> list:
    weights = mixing.round_robin_weights(1, 2, 3)
    return sorted(
        mixing.compute_document_usage(
            documents(spark, ROWS), weights, recipe=SMALL_SHARDS
        ).collect()
    )


def test_excess_budget_of_capped_sources_is_redistributed(usage):
    targets = {"Web": 1050, "books": 600, "code": 300, None: 1050}
    sampled_words = Counter()
    for row in usage:
        assert row.target == pytest.approx(targets[SOURCES[row.doc_id]])
        assert row.source_size == 10 * SOURCES.count(SOURCES[row.doc_id])
        sampled_words[SOURCES[row.doc_id]] += row.taken
    assert sampled_words == targets and len(usage) == len(ROWS)


def test_documents_repeat_only_after_source_is_exhausted(usage):
    repeats = {(SOURCES[row.doc_id], row.taken // row.size) for row in usage}
    assert repeats == {
        ("Web", 0),
        ("Web", 1),
        ("books", 3),
        ("code", 3),
        (None, 1),
        (None, 2),
    }


def test_mix_matches_planned_usage_regardless_of_order_and_partitioning(spark, usage):
    docs = documents(spark, ROWS[::-1]).repartition(5)
    weights = mixing.round_robin_weights(1, 2, 3)
    mixed_df = mixing.mix(docs, weights, recipe=SMALL_SHARDS, shard_column="shard")
    assignments = [(row.doc_id, row.shard) for row in mixed_df.collect()]
    assert Counter(assignments) == Counter(
        (row.doc_id, shard) for row in usage for shard in row.shards
    )
    # 53 + 30 + 15 + 53 blocks are split into 7 shards of 21 or 22 blocks. Two blocks are half full.
    shard_sizes = Counter(shard for _, shard in assignments)
    assert sorted(shard_sizes) == list(range(7)) and all(
        40 <= size <= 44 for size in shard_sizes.values()
    )
    assert mixed_df.columns == docs.columns and not uses_python_udf(mixed_df)
    assert re.search(r"SortMergeJoin \[rank#\d+, block", get_executed_plan(mixed_df))


@pytest.mark.parametrize("share", [0.05, 0.54, 1.95])
def test_short_documents_fill_budget_left_by_long_documents(spark, share):
    lengths = [*range(1, 200, 2), *[5000] * 10]
    rows = [
        (doc_id, "word " * length, None, "web") for doc_id, length in enumerate(lengths)
    ]
    config = mixing.MixConfig(share=share)
    usage_df = mixing.compute_document_usage(
        documents(spark, rows), mixing.round_robin_weights(1), recipe=config
    )
    assert sum(row.taken for row in usage_df.collect()) == pytest.approx(
        share * 60_000, abs=100
    )


def test_splitting_tree_assigns_each_block_once_uniformly_at_random(spark):
    quotas = spark.createDataFrame(
        enumerate([6000, 3000, 1003, 0]), "rank int, quota long"
    )
    assignments = assign_blocks_to_shards(
        quotas, blocks=10_003, shards=200, seed=1
    ).collect()
    expected_blocks = [
        (rank, block) for rank, quota in quotas.collect() for block in range(quota)
    ]
    assert sorted((row.rank, row.block) for row in assignments) == expected_blocks
    assert set(Counter(row.shard for row in assignments).values()) == {50, 51}
    blocks_per_shard = np.bincount([row.shard for row in assignments if row.rank == 1])
    assert blocks_per_shard.var() == pytest.approx(50 * 0.3 * 0.7, rel=0.3)


def test_duplicate_rows_count_once_and_blank_or_unweighted_rows_are_excluded(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    weights = mixing.weights_by_source({"web": 1})
    sizes = Counter(
        (row.doc_id, row.size)
        for row in mixing.compute_document_usage(docs, weights).collect()
    )
    assert sizes == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in set(EDGE_CASE_ROWS)
    )
    assert Counter(collect_doc_ids(mixing.mix(docs, weights))) == {
        9004: 3,
        9008: 3,
        9009: 6,
        None: 3,
    }


def test_empty_input_returns_no_document_usage(spark):
    assert mixing.compute_document_usage(
        documents(spark, []), mixing.round_robin_weights(1)
    ).isEmpty()
