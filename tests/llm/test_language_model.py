from collections import Counter
from itertools import pairwise
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthbook.llm import language_model
from hearthbook.llm.support import elias_fano, packets
from hearthbook.llm.support.ngram_trie import Trie
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    split_words,
)

PHRASE = "the kettle sings when the water boils"
TRAINING = [
    (doc_id, f"{generate_text(doc_id).replace(' ', ' The ')} {PHRASE}")
    for doc_id in range(300)
]
TRAINING += EDGE_CASE_ROWS
REVERSED_PHRASE = " ".join(PHRASE.split()[::-1])
HELD_OUT = [
    (500, PHRASE),
    (501, REVERSED_PHRASE),
    (502, f"new {generate_text(502)} the new"),
]


def tokens(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), ""]


def reference_scores(training_rows: list[tuple], rows: list[tuple]) -> list[tuple]:
    counts = Counter(token for row in training_rows for token in tokens(row[1]))
    bigrams = Counter(
        pair for row in training_rows for pair in pairwise(["", *tokens(row[1])])
    )
    successors = Counter(context for context, _ in bigrams)
    total = counts.total() + len(counts) + 1
    discount = language_model.DISCOUNT

    def quantise_log_prob(probability: float) -> float:
        return round(16 * log10(probability)) / 16

    def compute_metrics(text: str | None) -> np.ndarray:
        sums = np.zeros(4)
        for context, word in pairwise(["", *tokens(text)]):
            unigram_prob = (counts[word] + 1) / total
            backoff = (
                discount * successors[context] / counts[context]
                if counts[context]
                else 1
            )
            score = quantise_log_prob(backoff) + quantise_log_prob(unigram_prob)
            if bigram_count := bigrams[context, word]:
                score = quantise_log_prob(
                    (bigram_count - discount) / counts[context] + backoff * unigram_prob
                )
            sums += 1, word in counts, log10(unigram_prob), score
        return sums

    return [(doc_id, compute_metrics(text)) for doc_id, text, *_ in rows]


def assert_scores_match_reference(
    spark, model: language_model.BigramModel, rows: list[tuple]
) -> None:
    def sort_key(row: tuple) -> tuple:
        return str(row[0]), row[1], round(row[3], 6)

    actual = language_model.score(documents(spark, rows), model).collect()
    expected = [
        (doc_id, *metrics) for doc_id, metrics in reference_scores(TRAINING, rows)
    ]
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert row.doc_id == expected_row[0] and row[1:] == pytest.approx(
            expected_row[1:], rel=1e-9
        )


@pytest.fixture(scope="module")
def model(spark) -> language_model.BigramModel:
    return language_model.fit(documents(spark, TRAINING), tokens_per_shard=4000)


def test_scores_match_reference_with_hot_key_split_across_all_shards(spark, model):
    assert model.lexicon.slices(np.array([0]))[0] == model.lexicon.shards > 10
    assert_scores_match_reference(spark, model, TRAINING + HELD_OUT)
    expected = dict(reference_scores(TRAINING, HELD_OUT))
    assert (
        expected[500][3] > expected[500][2] + 5 and expected[501][3] < expected[501][2]
    )


def test_rows_with_duplicate_or_null_ids_are_scored_independently(spark, model):
    shared_ids = [None, 7, -(2**63)]
    rows = [(shared_ids[n % 3], generate_text(n, n)) for n in range(60)]
    assert_scores_match_reference(
        spark, model, rows + [(doc_id, PHRASE) for doc_id in shared_ids] * 20
    )


def test_relaying_packets_preserves_scores(spark, model, monkeypatch):
    docs = documents(spark, TRAINING)
    direct_rows = language_model.score(docs, model).collect()
    monkeypatch.setattr(packets, "FAN_OUT", 2)
    relayed_df = language_model.score(
        docs, language_model.fit(docs, tokens_per_shard=7000)
    )
    assert Counter(relayed_df.collect()) == Counter(direct_rows)


def test_shards_are_balanced_and_memory_mapped(model):
    allocated_before = pa.total_allocated_bytes()
    tries = [
        Trie.open(f"{model.folder}/shard-{shard}.arrow")
        for shard in range(model.lexicon.shards)
    ]
    assert pa.total_allocated_bytes() <= allocated_before
    sizes = [len(trie.bigram_costs) for trie in tries]
    assert max(sizes) < 1.5 * np.mean(sizes)
    assert sum(trie.successors.nbytes for trie in tries) < 2 * sum(sizes)


def test_fit_and_score_handle_empty_input(spark, model):
    untrained = language_model.fit(documents(spark, []))
    scored_df = language_model.score(documents(spark, [(1, "a b")]), untrained)
    assert scored_df.collect() == [(1, 3, 0, 0.0, 0.0)]
    assert language_model.score(documents(spark, []), model).isEmpty()


@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**50), max_size=300),
    st.integers(0, 2**51),
)
def test_elias_fano_indexing_and_search_match_sorted_array(values, target):
    sorted_values = np.array(sorted(values), np.int64)
    encoded = elias_fano.EliasFano(elias_fano.encode(sorted_values))
    assert np.array_equal(encoded[np.arange(len(encoded))], sorted_values)
    search_keys = np.r_[sorted_values, sorted_values + 1, target, 0]
    positions, is_equal = encoded.successor(search_keys)
    assert np.array_equal(positions, np.searchsorted(sorted_values, search_keys))
    assert np.array_equal(is_equal, np.isin(search_keys, sorted_values))


@given(
    st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 3)),
    st.none() | st.integers(0, 2),
)
def test_packet_round_trip_preserves_columns(rows, encoded_column):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert np.array_equal(
        packets.unpack(packets.pack(list(columns), encoded_column)), columns
    )
