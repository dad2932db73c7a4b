"""Tests for per-household publishing across multiple runs."""

from hearthbook.plans.households import publishing
from tests.builders import account, flagged_txn, make_input_df, make_ledger
from tests.compare import collect_dict, collect_rows


def test_held_household_keeps_previous_totals_and_publish_can_be_rolled_back(
    spark, warehouse
):
    accounts = make_input_df(
        spark, "source_accounts", [account("card_1", 1), account("card_2", 2)]
    )

    def publish(amount: float, **second_household_overrides) -> list[tuple]:
        ledger = make_ledger(
            spark,
            flagged_txn("a", amount=amount),
            flagged_txn(
                "b", amount=amount, source_name="card_2", **second_household_overrides
            ),
        )
        return collect_rows(publishing.publish(ledger, accounts, warehouse))

    def read_published_spend() -> dict[int, float]:
        published_df = warehouse.read(publishing.PUBLISHED_TABLE)
        return collect_dict(published_df, "household_id", "real_spend_amount")

    assert publish(10.0) == [(1, "published", "", 1, 10), (2, "published", "", 1, 10)]

    # Spend of this size is only a warning, while an unclassified month is a failure.
    failed_check = "E1_unclassified_ratio_le_20pct"
    for _ in range(2):
        decisions = publish(6e6, category_lv1="未分類")
        assert decisions == [
            (1, "published", "", 1, 6e6),
            (2, "held", failed_check, 1, 10),
        ]
    assert read_published_spend() == {1: 6e6, 2: 10}
    assert collect_rows(warehouse.read(publishing.HELD_TABLE)) == [(2, failed_check)]

    publishing.roll_back(warehouse)
    assert read_published_spend() == {1: 10, 2: 10}
    publishing.roll_back(warehouse)
    assert read_published_spend() == {}
