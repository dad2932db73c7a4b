import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from hearthbook.llm import simhash
from hearthbook.llm.support.tiles import assign_tiles
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    reference_components,
    documents,
    collect_doc_ids,
    generate_text,
    split_words,
)

LONG_TEXT = generate_text(1, words=600)
ROWS = [
    *((doc_id, f"{LONG_TEXT} ending{doc_id}") for doc_id in range(12)),
    *((doc_id, generate_text(doc_id)) for doc_id in range(20, 50)),
    *[(60, "Two Words"), (61, "two\n words"), (62, "one two three four five")],
    *EDGE_CASE_ROWS,
]


def plain_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingle_starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))


def reference_clusters(fingerprints: set[int], max_distance: int = 4) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return reference_components(list(fingerprints), edges)


@pytest.fixture(scope="module")
def expected() -> list[list[tuple]]:
    """Return the (doc_id, fingerprint) pairs in each cluster, sorted by id with nulls last."""
    rows = [(doc_id, plain_fingerprint(text)) for doc_id, text, *_ in ROWS]
    clusters = reference_clusters({fingerprint for _, fingerprint in rows})
    members = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        members[clusters[row[1]]].append(row)
    return list(members.values())


def test_fingerprints_and_clusters_match_reference(spark, expected):
    actual = simhash.near_copy_groups(documents(spark, ROWS)).collect()
    assert Counter((row[0], row[1] % 2**64, *row[2:]) for row in actual) == Counter(
        (*row, rows[0][0], len(rows)) for rows in expected for row in rows
    )
    assert len({row.fingerprint for row in actual if row.component_id == 0}) > 1


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark, expected):
    docs = documents(spark, ROWS)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert Counter(collect_doc_ids(deduped_df)) == Counter(
        rows[0][0] for rows in expected
    )
    assert deduped_df.columns == docs.columns


@pytest.mark.parametrize(("blocks", "piece_size"), [(5, 16), (7, 512)])
def test_spanning_edges_preserve_components_in_skewed_buckets_and_long_chains(
    spark, blocks, piece_size
):
    rng = random.Random(blocks)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(flip_random_bits(chain[-1], rng.choice([4, 4, 4, 5])))
    dense_cluster = [flip_random_bits(centre, rng.randint(2, 4)) for _ in range(250)]
    nodes = {value - 2**63 for value in chain + dense_cluster}
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        edges = simhash.find_spanning_edges(nodes_df, 4, blocks, piece_size).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert reference_components(list(nodes), edges) == reference_clusters(nodes)


def test_skewed_bucket_is_split_into_small_tiles(spark):
    bucket_df = spark.range(3000).selectExpr("id", "0 AS bucket")
    tile_sizes = (
        assign_tiles(bucket_df, ["bucket"], "id", 100)
        .groupBy("low", "high")
        .count()
        .collect()
    )
    assert (
        len(tile_sizes) == 30 * 31 // 2
        and max(row["count"] for row in tile_sizes) < 280
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_copy_groups(documents(spark, [])).isEmpty()
