"""Compare transfer pairs with a brute-force search and matched groups with the source groups."""

from collections import defaultdict
from datetime import date, timedelta
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest

from hearthbook.operators import matched_groups, pairing
from hearthbook.operators.pairing import pair_in_order
from hearthbook.plans.matching.queries import (
    internal_transfer_pairs,
    matched_group_assignment,
)
from hearthbook.sources.folders import materialize
from hearthbook.vocabulary import DEDUP_KEY
from tests.builders import account, bank_txn, make_input_df, make_ledger, txn
from tests.compare import assert_same_rows, collect_dict, collect_rows, run_sql_file


def brute_force_pairs(legs: list[dict], max_days: int) -> dict[str, tuple[str, int]]:
    sorted_legs = sorted(legs, key=lambda leg: (leg["txn_date"], leg["leg"]))
    candidates = [leg for leg in sorted_legs if not leg["seeks"]]
    pairs = {}
    for source in (leg for leg in sorted_legs if leg["seeks"]):
        for candidate in candidates:
            days = (candidate["txn_date"] - source["txn_date"]).days
            is_eligible = (
                candidate["pool"] == source["pool"]
                and candidate["account"] != source["account"]
            )
            if is_eligible and 0 <= days <= max_days:
                pairs[source["leg"]] = (candidate["leg"], days)
                candidates.remove(candidate)
                break
    return pairs


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("legs_per_pool", [10, 10_000], ids=["bundled", "leg by leg"])
@pytest.mark.parametrize("seed", range(3))
def test_pairing_matches_brute_force(spark, seed, legs_per_pool):
    rng = Random(seed)
    # Each character in a pool name is an account; repeats increase its sampling weight.
    pools = rng.choices(["a", "ab", "aaaab", "abc", "aaaaaaabc", "abcdefgh"], k=2000)
    legs = [
        {
            "leg": f"{rng.choice('zZ～😀')}{i}",
            "pool": pool,
            "account": rng.choice(pool),
            "txn_date": date(2026, 1, 1)
            + timedelta(rng.choice([0, 1, 2, 4, 5, 9, 12, 13])),
            "seeks": rng.random() < 0.35 + 0.15 * seed,
        }
        for i, pool in enumerate(pools)
    ]
    pairs = pair_in_order(
        spark.createDataFrame(pa.Table.from_pylist(legs)), 3, legs_per_pool
    )
    expected = [
        (source, *match) for source, match in brute_force_pairs(legs, 3).items()
    ]
    assert_same_rows(pairs.collect(), expected)


def test_outlier_account_does_not_force_large_pool_into_single_task(spark):
    legs = spark.range(60_000).selectExpr(
        "string(id) AS leg",
        "'pool' AS pool",
        "if(id = 777, 'stray', string(pmod(hash(id), 2))) AS account",
        "DATE '2026-01-01' + int(id % 3) AS txn_date",
        "id % 2 = 0 AS seeks",
    )
    with patch.object(pairing, "_allocate", wraps=pairing._allocate) as allocate_spy:
        pairs = pair_in_order(legs, 3, legs_per_pool=1000)
    assert sum(call.args[0].count() for call in allocate_spy.call_args_list) < 100
    ((pair_count, source_count, candidate_count),) = collect_rows(
        pairs.selectExpr("count(*)", "count(DISTINCT seeker)", "count(DISTINCT offer)")
    )
    assert pair_count == source_count == candidate_count > 29_000


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_transfer_pairs_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    legs = [
        {
            "leg": row[DEDUP_KEY],
            "pool": (row["household_id"], row["amount_abs"]),
            "account": row["source_name"],
            "txn_date": row["txn_date"],
            "seeks": row["direction"].lower() == "outflow",
        }
        for row in run_sql_file("household_ledger", data_dir)
        if row["transaction_kind"] == "internal_transfer"
        and row["amount_abs"] is not None
        and (row["direction"] or "").lower() in ("inflow", "outflow")
    ]
    pairs = defaultdict(lambda: (None, None), brute_force_pairs(legs, 3))
    assert pairs
    expected = [
        (
            leg["leg"],
            leg["pool"][0],
            leg["txn_date"],
            leg["pool"][1],
            *pairs[leg["leg"]],
        )
        for leg in legs
        if leg["seeks"]
    ]
    assert_same_rows(internal_transfer_pairs(spark, data_dir).collect(), expected)


def test_matches_card_bills_to_debits_and_pairs_transfer_legs(spark):
    def make_purchase(key: str, card: str, amount: float, **columns) -> dict:
        return txn(
            key,
            source_name=card,
            amount=amount,
            payment_due_date="2025-11-27",
            **columns,
        )

    def make_debit(key: str, amount: float, txn_date: str) -> dict:
        return bank_txn(
            key, amount=amount, txn_date=txn_date, description_raw="カード引落"
        )

    def make_transfer_in(key: str, source_name: str, amount: float) -> dict:
        return bank_txn(
            key,
            source_name=source_name,
            amount=amount,
            description_raw="振替",
            direction="inflow",
        )

    ledger = make_ledger(
        spark,
        make_purchase("buy", "card_1", 700.0),
        make_purchase(
            "return", "card_1", 200.0, direction="inflow", transaction_kind="refund"
        ),
        make_purchase("partial bill", "card_2", 40.0),
        make_debit("inexact debit", 90.0, "2025-11-27"),
        make_debit("exact debit", 500.0, "2025-11-28"),
        make_debit("late debit", 40.0, "2025-12-20"),
        bank_txn("sent", description_raw="振替"),
        make_transfer_in("received", "bank_2", 1000.0),
        make_transfer_in("elsewhere", "bank_9", 1000.0),
        bank_txn("whole sum", description_raw="振替", amount=5000.0),
        make_transfer_in("whole sum less fee", "bank_2", 4780.0),
        bank_txn("odd sum", description_raw="振替", amount=9100.0),
        make_transfer_in("odd sum less fee", "bank_2", 8880.0),
        bank_txn("too much", description_raw="振替", amount=20_900.0),
        make_transfer_in("too little", "bank_2", 19_100.0),
        txn("tiny bill", amount=5.0, payment_due_date="2025-12-20"),
        bank_txn("rent", matched_group_id="loaded"),
    )
    cards = [account(name, funding_account="bank_1") for name in ("card_1", "card_2")]
    banks = [account("bank_1"), account("bank_2"), account("bank_9", household_id=9)]
    assigned = matched_groups.assign(
        ledger, make_input_df(spark, "source_accounts", cards + banks)
    )
    groups = defaultdict(list)
    for key, *group in collect_rows(
        assigned, DEDUP_KEY, "matched_by", "matched_group_id"
    ):
        groups[tuple(group)].append(key)
    assert sorted((keys, matched_by) for (matched_by, _), keys in groups.items()) == [
        (["buy", "exact debit", "return"], "exact"),
        (
            ["elsewhere", "late debit", "rent", "tiny bill", "too little", "too much"],
            None,
        ),
        (["inexact debit", "partial bill"], "approximate"),
        (["odd sum", "odd sum less fee"], "approximate"),
        (["received", "sent"], "exact"),
        (["whole sum", "whole sum less fee"], "approximate"),
    ]


def test_approximate_matching_skips_candidates_outside_amount_range(spark):
    def make_debit(key: str, amount: float, txn_date: str) -> dict:
        return bank_txn(
            key, amount=amount, txn_date=txn_date, description_raw="カード引落"
        )

    def make_transfer(key: str, amount: float, txn_date: str, **columns) -> dict:
        return bank_txn(
            key, amount=amount, txn_date=txn_date, description_raw="振替", **columns
        )

    inflow_fields = {"source_name": "bank_2", "direction": "inflow"}
    ledger = make_ledger(
        spark,
        txn(
            "bill", source_name="card_1", amount=10_000.0, payment_due_date="2025-11-27"
        ),
        *(make_debit(f"small debit {i}", 500.0 + i, "2025-11-27") for i in range(5)),
        make_debit("debit", 11_000.0, "2025-11-28"),
        make_debit("later debit", 10_001.0, "2025-11-29"),
        make_transfer("sent", 5500.0, "2025-11-10"),
        make_transfer("unrelated", 5900.0, "2025-11-10", **inflow_fields),
        make_transfer("received", 5280.0, "2025-11-11", **inflow_fields),
    )
    accounts = [
        account("card_1", funding_account="bank_1"),
        account("bank_1"),
        account("bank_2"),
    ]
    assigned = matched_groups.assign(
        ledger, make_input_df(spark, "source_accounts", accounts)
    )
    groups = defaultdict(list)
    for key, group in collect_rows(
        assigned.filter("matched_by IS NOT NULL"), DEDUP_KEY, "matched_group_id"
    ):
        groups[group].append(key)
    assert sorted(groups.values()) == [["bill", "debit"], ["received", "sent"]]


def test_range_pairing_matches_brute_force(spark):
    rng = Random(3)
    legs = [
        {
            "leg": f"leg {i}",
            "pool": rng.choice(["busy", "busy", f"quiet {i % 50}"]),
            "account": rng.choice("aaabbc"),
            "txn_date": date(2025, 1, 1) + timedelta(rng.randrange(20)),
            "seeks": rng.random() < 0.5,
            "amount": (amount := rng.randrange(100)),
            "lowest": amount - rng.randrange(20),
            "highest": amount,
        }
        for i in range(3000)
    ]
    sorted_legs = sorted(legs, key=lambda leg: (leg["txn_date"], leg["leg"]))
    candidates = [leg for leg in sorted_legs if not leg["seeks"]]
    expected = []
    for source in (leg for leg in sorted_legs if leg["seeks"]):
        for candidate in candidates:
            days = (candidate["txn_date"] - source["txn_date"]).days
            is_eligible = (
                candidate["pool"] == source["pool"]
                and candidate["account"] != source["account"]
            )
            is_in_range = source["lowest"] <= candidate["amount"] <= source["highest"]
            if is_eligible and is_in_range and 0 <= days <= 5:
                expected.append((source["leg"], candidate["leg"], days))
                candidates.remove(candidate)
                break
    actual_df = pairing.pair_in_range(
        spark.createDataFrame(pa.Table.from_pylist(legs)), max_days=5
    )
    assert len(expected) > 500 and sorted(actual_df.collect()) == sorted(expected)


def test_assigned_groups_meet_precision_and_recall_thresholds(spark, sample_dir):
    ledger = run_sql_file("canonical_reclassified", sample_dir)
    result_df = materialize(matched_group_assignment(spark, sample_dir))
    assigned, roles = (
        collect_dict(result_df, DEDUP_KEY, name)
        for name in ("matched_group_id", "match_role")
    )
    assert len(assigned) == len(ledger)

    def get_linked_pairs(get_group_id) -> set[tuple[str, str]]:
        """Return the key pairs of rows in the same group but on different accounts."""
        members = defaultdict(list)
        for row in ledger:
            if get_group_id(row):
                members[get_group_id(row)].append(row)
        return {
            (left[DEDUP_KEY], right[DEDUP_KEY])
            for rows in members.values()
            for left in rows
            for right in rows
            if left["source_name"]
            and right["source_name"] not in (None, left["source_name"])
        }

    actual = get_linked_pairs(lambda row: assigned[row[DEDUP_KEY]])
    expected = get_linked_pairs(lambda row: row["matched_group_id"])
    labelled_keys = {row[DEDUP_KEY] for row in ledger if row["matched_group_id"]}
    assert (
        len(actual & expected) / sum(set(pair) <= labelled_keys for pair in actual)
        > 0.95
    )
    assert len(actual & expected) / len(expected) > 0.9

    # A third of the pairs have no source group to compare with, so reconcile every group's amounts.
    group_totals = defaultdict(lambda: [0.0, 0.0, False])
    for row in (row for row in ledger if assigned[row[DEDUP_KEY]]):
        role = roles[row[DEDUP_KEY]]
        totals = group_totals[assigned[row[DEDUP_KEY]]]
        is_refund = (
            role == "card_usage" and (row["direction"] or "").lower() == "inflow"
        )
        totals[role in ("card_debit", "transfer_in")] += (row["amount_abs"] or 0) * (
            -1
        ) ** is_refund
        totals[2] = role.startswith("transfer")
    for sent, received, is_transfer in group_totals.values():
        is_close = (
            0 <= sent - received <= 1000
            if is_transfer
            else 0.8 * sent <= received <= 4 * sent
        )
        assert is_close or abs(sent - received) <= 1
