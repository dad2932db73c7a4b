from collections import Counter
from dataclasses import replace
from itertools import count

import numpy as np

from hearthbook.llm.embedding_dedup import SearchConfig, find_near_duplicate_groups
from hearthbook.llm.support.multi_index import MultiIndex
from tests.llm.corpora import reference_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_cells_are_probed_in_order_of_distance():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.standard_normal((400, 10)))
    index = replace(MultiIndex.fit(vectors, 6, rng), probes=20)
    left_codebook, right_codebook = index.codebooks
    centroids = np.array(
        [np.r_[left, right] for left in left_codebook for right in right_codebook]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert np.array_equal(
        index.nearest_cells(vectors), distances.argsort(axis=1)[:, :20]
    )


def test_finds_pairs_near_similarity_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((700, 32)))
    neighbours = base_vectors + 0.39 * l2_normalize(
        rng.standard_normal(base_vectors.shape)
    )
    dense_cluster = base_vectors[0] + 0.01 * rng.standard_normal((200, 32))
    vectors = np.vstack([base_vectors, neighbours, dense_cluster, dense_cluster[:50]])
    labels = np.r_[np.arange(1400) % 2, np.zeros(250, int)]
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    expected_degrees = adjacency.sum(axis=1) - 1
    expected_components = reference_components(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )

    df = spark.createDataFrame(zip(count(), vectors.tolist(), labels.tolist()), SCHEMA)
    small_cell_config = SearchConfig(vectors_per_cell=16, piece_size=80)
    actual = sorted(find_near_duplicate_groups(df, search=small_cell_config).collect())
    degrees = np.array([row.n_links for row in actual])
    has_one_neighbour = expected_degrees == 1
    assert (
        300 < has_one_neighbour.sum() < 1200
        and degrees[has_one_neighbour].mean() >= 0.95
    )
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.98 * expected_degrees.sum()
    assert all(
        expected_components[row.vec_id] == expected_components[row.component_id]
        for row in actual
    )
    assert {row.component_id for row in actual[1400:]} == {0}
    assert actual[0].measured_recall >= 0.98


def test_invalid_vectors_are_singletons_and_duplicates_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)),
        *[(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)],
        *[(23, [1.0, 0.0, 0.0], 1), (24, [-1.0, 0.0], 1)],
        *[(30, [1.0, 0.0], 1), (30, [1.0, 0.0], 1), (None, [1e300, 3e299], 1)],
        (31, [1e-300, 6e-301], 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS id", "3 AS kept"
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), *range(20, 25)]]
    connected = [
        (30, 2, 30, True),
        (30, 2, 30, True),
        (None, 3, 30, False),
        (31, 1, 30, False),
    ]
    assert Counter(
        row[:4] for row in find_near_duplicate_groups(df).collect()
    ) == Counter(singletons + connected)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(spark.createDataFrame([], SCHEMA)).isEmpty()
