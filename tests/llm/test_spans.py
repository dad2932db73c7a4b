import random

from pyspark.sql.functions import col

from hearthbook.llm.support.spans import replace_spans

SCHEMA = "text string, spans array<struct<start: long, end: long, replacement: string>>"


def reference_rewrite(text: str, spans: list[tuple]) -> str:
    result, cursor = "", 0
    for start, end, replacement in spans:
        if start >= cursor:
            result += text[cursor:start] + replacement
        cursor = max(cursor, end)
    return result + text[cursor:]


def test_replace_spans_matches_reference_for_nested_overlapping_and_adjacent_spans(
    spark,
):
    rng, rows = random.Random(0), [("", [])]
    for _ in range(300):
        starts = sorted(rng.choices(range(30), k=rng.randrange(8)))
        spans = [
            (start, min(30, start + rng.randint(1, 8)), f"<{n}>")
            for n, start in enumerate(starts)
        ]
        rows.append(("".join(rng.choices("ab é😀\ufeff\x00", k=30)), spans))
    replaced_col = replace_spans(col("text"), col("spans"))
    actual = (
        spark.createDataFrame([*rows, (None, [])], SCHEMA)
        .select(replaced_col)
        .collect()
    )
    assert [text for (text,) in actual] == [
        *(reference_rewrite(*row) for row in rows),
        None,
    ]
