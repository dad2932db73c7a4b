from collections import Counter

import corpus_pipeline
from hearthbook.sources.folders import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, collect_doc_ids, generate_text


def test_each_stage_processes_previous_stage_output(spark):
    long_text = generate_text(0, words=1500)
    clean_rows = [
        (n, generate_text(n), "aa", "web" if n % 4 else "wiki") for n in range(1, 41)
    ]
    duplicates = [(50, generate_text(1).upper(), "aa", "web")]
    near_duplicates = [
        (60, long_text, "aa", "books"),
        (61, f"{long_text} mi", "aa", "books"),
    ]
    docs = documents(spark, clean_rows + duplicates + near_duplicates + EDGE_CASE_ROWS)
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "unused")))

    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    raw, recognised, exact_deduped, near_deduped, mixed = (
        Counter(collect_doc_ids(output)) for output in outputs[:-1]
    )
    assert raw - recognised == Counter([9001, 9002, 9003, 9004, 9005, 9007, None])
    assert recognised - exact_deduped == Counter([1, 9008])
    assert exact_deduped - near_deduped == Counter([61])
    assert set(mixed) <= set(near_deduped) and mixed[4] == 3
    sequences = outputs[-1].collect()
    packed_doc_ids = [
        doc_id
        for row in sequences
        for doc_id, n in zip(row.doc_ids, row.pieces)
        if n == 0
    ]
    assert Counter(packed_doc_ids) == mixed


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
