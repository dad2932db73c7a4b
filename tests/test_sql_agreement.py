"""Tests that each query with a ``.sql`` file matches the result of running that file in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from hearthbook import catalogue
from tests.compare import assert_matches_sql, run_sql_file

QUERIES_WITH_SQL = [
    name for name in catalogue.queries() if name in catalogue.sql_files()
]

# These are tested elsewhere using hand-computed cases, brute force, error bounds or held-out rows.
# Each query maps to its expected row count on empty input tables.
QUERIES_WITHOUT_SQL = {
    "approx_duplicate_factor": 1,
    "approx_spend_quantiles": 0,
    "category_suggestion_model": 0,
    "gold_build_diff": 0,
    "gold_build_rollback": 24,
    "household_spend_forecast": 0,
    "internal_transfer_pairs": 0,
    "matched_group_assignment": 0,
    "merchant_alias_groups": 0,
    "review_kind_model": 0,
    "rule_candidate_merchants": 0,
    "stored_build_validation": 24,
    "uploads_to_published_gold": 0,
    "val_schema_contract": 21,
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def comparisons(request, spark, cluster_like_session) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons on one dataset concurrently, as one query leaves cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    session = cluster_like_session if request.param == "messy" else spark

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(catalogue.queries()[name](session, data_dir), name, data_dir)
        assert request.param == "empty" or run_sql_file(
            name, data_dir
        ), "nothing was compared"

    selected = {item.name for item in request.session.items}
    names = [
        name
        for name in QUERIES_WITH_SQL
        if f"test_query[{request.param}-{name}]" in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare_with_sql, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query(comparisons, name):
    comparisons[name].result()


def test_all_catalogue_queries_are_covered():
    assert sorted(catalogue.queries()) == sorted(
        [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL]
    )


@pytest.mark.parametrize(("name", "rows_from_nothing"), QUERIES_WITHOUT_SQL.items())
def test_queries_without_sql_handle_empty_input(
    spark, empty_dir, name, rows_from_nothing
):
    assert (
        len(catalogue.queries()[name](spark, empty_dir).collect()) == rows_from_nothing
    )
