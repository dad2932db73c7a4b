"""Small test corpora and shared helpers. All words, names and numbers are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators also use, added to inputs to test for name collisions.
CLASHING_NAMES = (
    "id key row node size count score spans shard text_sha256 _hash _bits _salt _rank lang_pred"
).split()

SYLLABLES = {
    "aa": "ka ro mi su ten na yo shi ru ha".split(),
    "bb": "bre gul wor thap ed ixt of plo und ech".split(),
    "cc": "да не ско при ли вё жу ты мо ря".split(),
}


def generate_text(seed: int, words: int = 60, language: str = "aa") -> str:
    """Generate seeded random text in one of the synthetic languages."""
    rng = random.Random(seed)
    lengths = (rng.randint(1, 4) for _ in range(words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


# Nulls in every column, blank and very long texts, duplicate rows and duplicate ids.
EDGE_CASE_ROWS = [
    (9001, None, "aa", "web"),
    (9002, "", None, "web"),
    (9003, " \t\n\x0b\x0c\r", "aa", None),
    (9004, "12 + 34", "bb", "web"),
    (9005, "É 😀 x　Y", None, None),
    (9006, generate_text(9006, words=30_000), "aa", "books"),
    (9007, "x" * 200_000, None, "books"),
    (9008, generate_text(9008), "aa", "web"),
    (9008, generate_text(9008), "aa", "web"),
    (9009, generate_text(1009), "aa", "web"),
    (9009, generate_text(2009), "aa", "web"),
    (None, generate_text(9010), "aa", "web"),
    (None, None, None, None),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from full or partial (doc_id, text, lang, source) rows, adding CLASHING_NAMES."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CLASHING_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def collect_doc_ids(df: DataFrame) -> list[int | None]:
    return sorted(
        (row.doc_id for row in df.collect()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )


def reference_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(components[node]) for node in nodes}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
