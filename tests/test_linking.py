"""Compare connected components and merchant alias resolution with brute-force implementations."""

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import accumulate, combinations, pairwise, product
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest

from hearthbook.operators import linking
from hearthbook.operators.components import connected_components
from hearthbook.plans.linking.queries import merchant_alias_groups
from hearthbook.plans.review.queries import rule_candidate_merchants
from tests.builders import make_ledger, txn
from tests.compare import assert_same_rows, collect_dict, run_sql_file


def brute_force_groups(
    nodes: Iterable[str], edges: Iterable[tuple]
) -> set[frozenset[str]]:
    group_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = group_by_node[left] | group_by_node[right]
        group_by_node.update(dict.fromkeys(merged, merged))
    return set(group_by_node.values())


def words(text: str) -> list[str]:
    return unicodedata.normalize("NFKC", text).lower().split()


def within_one_edit(left: str, right: str) -> bool:
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def brute_force_aliases(merchants: Iterable[str | None]) -> list[tuple]:
    counts = Counter(name for name in merchants if name is not None and words(name))
    match_keys = {name: "".join(words(name)) for name in counts}
    edges = [
        (name, other_name)
        for (name, match_key), (other_name, other_key) in combinations(
            match_keys.items(), 2
        )
        if match_key == other_key
        or min(len(match_key), len(other_key)) >= 6
        and within_one_edit(match_key, other_key)
    ]
    return [
        (
            name,
            counts[name],
            min(group, key=lambda alias: (-counts[alias], alias)),
            len(group),
        )
        for group in brute_force_groups(counts, edges)
        for name in group
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("edges_per_chunk", [20, 100_000])
def test_connected_components_on_chain_star_and_sparse_graphs(spark, edges_per_chunk):
    rng = Random(2)
    edges = [
        *pairwise(f"chain{i:04d}" for i in range(1500)),
        *(("hub", f"spoke{i}") for i in range(1000)),
        *((f"n{rng.randrange(1200)}", f"n{rng.randrange(1200)}") for _ in range(600)),
        ("loop", "loop"),
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["node", "neighbour"]))
    labels = collect_dict(
        connected_components(edges_df, edges_per_chunk), "node", "component"
    )
    members = defaultdict(set)
    for node, component in labels.items():
        members[component].add(node)
    nodes = {node for edge in edges for node in edge}
    assert set(map(frozenset, members.values())) == brute_force_groups(nodes, edges)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_aliases_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    merchants = [
        row["merchant_raw"] for row in run_sql_file("canonical_reclassified", data_dir)
    ]
    assert_same_rows(
        merchant_alias_groups(spark, data_dir).collect(), brute_force_aliases(merchants)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_resolves_aliases_among_near_duplicate_names(spark):
    rng = Random(3)
    # A three-character alphabet produces many typos, transpositions and near misses.
    short_names = [
        "".join(rng.choices("ab😀", k=rng.randint(4, 9))) for _ in range(500)
    ]
    long_names = [
        "長" * 200 + suffix for suffix in ("abc", "abd", "bac", "xabc", "xyz")
    ]
    merchants = [*short_names, *long_names, "", "　", None, "ＡＢ ab", "abab"]
    ledger = make_ledger(
        spark, *(txn(f"{i}", merchant_raw=m) for i, m in enumerate(merchants))
    )
    assert_same_rows(
        linking.resolve_merchant_aliases(ledger).collect(),
        brute_force_aliases(merchants),
    )


def test_detects_typo_at_any_position_in_long_name(spark):
    rng, merchants = Random(4), []
    cases = product([64, 65, 128, 200], [0, 62, 63, 64, 65, 127, 128, 200])
    for length, pos in [*cases, (30_000, 12_345)]:
        for num_removed, typo in [(0, "!"), (1, "!"), (1, ""), (0, "!!"), (2, "!!")]:
            name = "".join(rng.choices("abcdef店", k=length))
            merchants += [name, name[:pos] + typo + name[pos + num_removed :]]
    ledger = make_ledger(
        spark, *(txn(f"{i}", merchant_raw=m) for i, m in enumerate(merchants))
    )
    assert_same_rows(
        linking.resolve_merchant_aliases(ledger).collect(),
        brute_force_aliases(merchants),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_rule_candidates_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    purchases = defaultdict(list)
    for row in run_sql_file("judged_transactions", data_dir):
        name = " ".join(words(row["merchant_raw"] or ""))
        if row["new_spend"] and row["rule_no"] >= 6 and name:
            purchases[name].append(row)
    spend = {
        name: sum(row["amount_abs"] or 0 for row in rows)
        for name, rows in purchases.items()
    }
    top_merchants = sorted(spend, key=lambda name: (-spend[name], name))[:100]
    shares = [
        running_total / sum(spend.values())
        for running_total in accumulate(map(spend.get, top_merchants))
    ]
    spellings = {
        name: {row["merchant_raw"] for row in purchases[name]} for name in top_merchants
    }
    expected = [
        (
            rank,
            name,
            float(spend[name]),
            len(purchases[name]),
            len(spellings[name]),
            share,
        )
        for rank, (name, share) in enumerate(zip(top_merchants, shares), start=1)
    ]
    assert_same_rows(rule_candidate_merchants(spark, data_dir).collect(), expected)
