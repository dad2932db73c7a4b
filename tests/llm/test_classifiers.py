import numpy as np
import pytest

from hearthbook.llm import language_id, quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    collect_doc_ids,
    generate_text,
)

LANGUAGES = list(SYLLABLES)
LABELLED = [
    (n, generate_text(n, 80, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(150)
]
MISLABELLED = [(200 + n, generate_text(200 + n, 80, "bb"), "aa") for n in range(2)]


@pytest.fixture(scope="module")
def filters(spark) -> language_id.LanguageFilters:
    rows = LABELLED + MISLABELLED + EDGE_CASE_ROWS[:5]
    return language_id.fit(documents(spark, rows), docs_per_language=40)


def test_identifies_language_of_held_out_texts_regardless_of_label(spark, filters):
    rows = [
        (n, generate_text(n, 6, LANGUAGES[n % 3]).upper(), "aa")
        for n in range(300, 420)
    ]
    predictions = language_id.identify_language(
        documents(spark, rows), filters
    ).collect()
    assert all(row.lang_pred == LANGUAGES[row.doc_id % 3] for row in predictions)
    assert all(0.6 < row.lang_score <= 1 for row in predictions)


def test_rejects_texts_without_letters_or_in_unknown_language(spark, filters):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "これは知らない言葉です")])
    undetermined_df = language_id.identify_language(docs, filters).filter(
        "lang_pred = 'und' AND lang_score = 0"
    )
    assert collect_doc_ids(undetermined_df) == [9001, 9002, 9003, 9004, None]
    recognised_df = language_id.filter_recognised(docs, filters)
    assert (
        collect_doc_ids(recognised_df) == [9006, 9008, 9008, 9009, 9009, None]
        and recognised_df.columns == docs.columns
    )


def test_saturated_filter_false_positives_do_not_inflate_score(filters):
    noise = np.random.default_rng(0).random(filters.masks.shape) < 0.8
    noisy_filters = language_id.LanguageFilters(
        ("noise",), noise.astype(np.uint8), np.array([0.8**2])
    )
    assert (
        noisy_filters.known_shares([np.random.default_rng(1).bytes(5000)]).item() < 0.05
    )


def test_ties_resolve_to_first_language_and_untrained_model_predicts_und(spark):
    docs = documents(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    tied = language_id.fit(docs)
    untrained = language_id.fit(documents(spark, []))
    assert {
        row.lang_pred for row in language_id.identify_language(docs, tied).collect()
    } == {"yy"}
    assert {
        row.lang_pred
        for row in language_id.identify_language(docs, untrained).collect()
    } == {"und"}
    assert collect_doc_ids(language_id.filter_recognised(docs, untrained)) == [1, 2]


def make_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted synthetic text to use as a low-quality example."""
    words = generate_text(seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 60][seed % 3]


def test_quality_model_generalises_to_held_out_texts(spark):
    rows = [
        (n, make_corrupted_text(n) if n % 4 == 0 else generate_text(n))
        for n in range(600)
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    label_rows = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (9001, 7),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    model = quality.fit(docs, labels, training=quality.TrainingConfig(max_rows=300))
    scored_rows = quality.score(docs, model).collect()
    assert len(scored_rows) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    held_out = [row for row in scored_rows if row.doc_id in range(400, 600)]
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 4 > 0) for row in held_out])
        >= 0.98
    )

    retrained = quality.fit(
        docs.repartition(5), labels, training=quality.TrainingConfig(max_rows=300)
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_without_labels_every_text_scores_one_half(spark):
    empty_labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit(documents(spark, []), empty_labels)
    scored_df = quality.score(documents(spark, EDGE_CASE_ROWS), model)
    assert {row.score for row in scored_df.collect()} == {0.5}
    assert quality.score(documents(spark, []), model).collect() == []
