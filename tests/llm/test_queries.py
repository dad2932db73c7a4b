"""Tests for the predefined corpus queries against the sample tables."""

from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from hearthbook.llm import queries
from tests.llm import test_personal_data, test_secret_scan
from tests.llm.corpora import documents, generate_text
from tests.llm.test_language_model import reference_scores, tokens
from tests.llm.test_simhash import plain_fingerprint


@pytest.fixture(scope="module")
def docs(sample_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


def assign_fold(doc_id: int, num_folds: int) -> int:
    return crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("query", "plain_spans"),
    [
        (queries.secret_findings, test_secret_scan.plain_spans),
        (queries.personal_data_findings, test_personal_data.plain_spans),
    ],
)
def test_span_report_digests_and_counts_match_reference(
    spark, sample_dir, docs, query, plain_spans
):
    rows = query(spark, sample_dir).collect()
    assert len(rows) == len(docs) and any(row.spans for row in rows)
    for row in rows:
        spans = plain_spans(docs[row.doc_id]["text"])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(formatted_spans)
        for name in row.__fields__[1:-2]:
            assert row[name] == sum(f"n_{kind}" == name for kind, _, _ in spans)


def test_exact_duplicates_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(queries.exact_copies(spark, sample_dir).collect()) == sorted(expected)


def test_fingerprints_are_sixteen_hex_digits(spark, sample_dir, docs):
    actual = dict(
        queries.simhash_near_copies(spark, sample_dir)[
            "doc_id", "fingerprint"
        ].collect()
    )
    assert actual == {
        doc_id: f"{plain_fingerprint(doc['text']):016x}" for doc_id, doc in docs.items()
    }


def test_bigram_model_outperforms_unigrams_on_held_out_texts(spark, sample_dir, docs):
    texts = [(doc_id, doc["text"]) for doc_id, doc in docs.items()]
    training_rows = [row for row in texts if assign_fold(row[0], 7) != 2]
    expected = dict(reference_scores(training_rows, texts))
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens(text)) for _, text in training_rows)
    }
    for row in rows:
        metrics = [row.n_tokens, row.n_known, row.base_score, row.score]
        assert metrics == pytest.approx(expected.pop(row.doc_id).tolist(), rel=1e-9)
        assert row.held_out == (assign_fold(row.doc_id, 7) == 2)
    assert (
        not expected
        and sum(row.score - row.base_score for row in rows if row.held_out) > 0
    )


def test_language_predictions_are_accurate_on_held_out_texts(spark, sample_dir, docs):
    rows = queries.predicted_languages(spark, sample_dir).filter("held_out").collect()
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in docs if assign_fold(doc_id, 3) == 1
    }
    assert np.mean([row.lang_pred == docs[row.doc_id]["lang"] for row in rows]) >= 0.98


def test_quality_predictions_are_accurate_on_held_out_texts(spark, sample_dir, docs):
    labels = dict(
        queries.read_table(spark, sample_dir, "labels")["doc_id", "quality"].collect()
    )
    rows = queries.quality_scores(spark, sample_dir).filter("held_out").collect()
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in docs if assign_fold(doc_id, 5) == 0
    }
    is_correct = [
        row.predicted == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.95


@pytest.mark.parametrize("doc_ids", [range(4), [None] * 4])
def test_near_duplicates_never_share_a_sequence(spark, tmp_path, doc_ids):
    texts = [
        f"{generate_text(seed, 500)} {suffix}"
        for seed in (1, 2)
        for suffix in ("ka", "ro")
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    assert all((fingerprints[i] ^ fingerprints[i + 1]).bit_count() <= 4 for i in (0, 2))
    rows = list(zip(doc_ids, texts, ["aa"] * 4, ["books", "books", "web", "web"]))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sources_by_bin = {}
    for row in queries.sequence_placements(spark, str(tmp_path)).collect():
        sources_by_bin.setdefault(row.bin_id, []).append(row.source)
    assert list(map(sorted, sources_by_bin.values())) == [["books", "web"]] * 2
