"""Incrementally maintained tables.

Each ``absorb`` call merges one labeled load or micro-batch. The result is independent of batch
boundaries and order. Tables skip labels they have already committed, and downstream tables read
from the stored upstream data, so a load can be safely retried after a failure at any point.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, lit, stack, struct, when

from hearthbook.functions.measures import alias_columns, row_count, total
from hearthbook.functions.transactions import is_kind
from hearthbook.operators import canonical, review, statements
from hearthbook.operators.groups import union_by_name
from hearthbook.operators.households import aggregate_by_household
from hearthbook.operators.statement_parsing import OUTCOMES
from hearthbook.plans.statements.bronze import LineStore
from hearthbook.policy import DEFAULT_POLICY, Policy
from hearthbook.sources import schemas
from hearthbook.sources.keyed_table import STORED_PREFIX, KeyedTable, stored_column
from hearthbook.sources.tables import empty_dataframe
from hearthbook.sources.warehouse import Warehouse
from hearthbook.vocabulary import HOUSEHOLD, DEDUP_KEY, MONTH


class DedupedStore:
    """The deduplicated stage, tracking each key's first load and the load of its current record."""

    def __init__(
        self, warehouse: Warehouse, name: str, policy: Policy = DEFAULT_POLICY
    ):
        self.policy = policy
        schema = self._best_copies(
            empty_dataframe(warehouse.spark, schemas.SILVER), 0
        ).schema
        self.table = KeyedTable(warehouse, name, schema, [DEDUP_KEY])

    def absorb(self, silver_df: DataFrame, load_number: int, batch_label: str) -> None:
        """Upsert records, replacing a stored row only if the incoming record ranks higher."""
        label = f"{batch_label}-load-{load_number}"
        deduped = self._best_copies(silver_df, load_number)
        first_load = {"first_load": least("first_load", stored_column("first_load"))}
        outranks_stored = canonical.DEDUP_ORDER.beats(STORED_PREFIX)
        self.table.merge(deduped, label, update=first_load, update_if=outranks_stored)
        # A late-arriving record can lower first_load even if it doesn't replace the stored row.
        if any(
            int(committed.rpartition("-")[2]) > load_number
            for committed in self.table.labels
        ):
            stored_values = {
                name: stored_column(name) for name in self.table.schema.names
            }
            self.table.merge(
                deduped, f"late-{label}", update=stored_values | first_load
            )

    def _best_copies(self, silver_df: DataFrame, load_number: int) -> DataFrame:
        load_columns = {
            "first_load": lit(load_number),
            "winning_load": lit(load_number),
        }
        return canonical.build_deduped(silver_df, self.policy).withColumns(load_columns)


class IncrementalLedger:
    """A ledger that retains each row's original values for ranking against later duplicates."""

    def __init__(
        self, warehouse: Warehouse, name: str, policy: Policy = DEFAULT_POLICY
    ):
        self.policy = policy
        schema = self._classified(
            empty_dataframe(warehouse.spark, schemas.SILVER)
        ).schema
        self.table = KeyedTable(warehouse, name, schema, [DEDUP_KEY])

    def absorb(self, silver_df: DataFrame, label: str | None = None) -> None:
        """Upsert records, replacing a stored row only if the incoming record ranks higher."""
        outranks_stored = canonical.CLASSIFIED_DEDUP_ORDER.beats(STORED_PREFIX)
        self.table.merge(self._classified(silver_df), label, update_if=outranks_stored)

    def read(self) -> DataFrame:
        """Return the ledger for all rows merged so far."""
        return canonical.as_ledger(self.table.read())

    def _classified(self, silver_df: DataFrame) -> DataFrame:
        deduped = canonical.build_deduped(silver_df, self.policy)
        return canonical.classify(deduped, self.policy).drop("kind_rule", "rule_no")


class IncrementalCashflow:
    """Income, spend and transaction count per household and month.

    Each load adds the amounts of its upserted records and subtracts those of the records they
    replace. Totals are decimals, so subtraction leaves no rounding error. Amounts are attributed
    using a stored account mapping, and move when an account is added, removed or changes household.
    """

    _MONEY = ("income_amount", "real_spend_amount")

    def __init__(
        self, warehouse: Warehouse, name: str, policy: Policy = DEFAULT_POLICY
    ):
        self.policy = policy
        schema = self._contributions(
            empty_dataframe(warehouse.spark, schemas.SILVER)
        ).schema
        tracked_columns = ["source_name", MONTH, *self._MONEY]
        self.copies = KeyedTable(
            warehouse, f"{name}_copies", schema, [DEDUP_KEY], remember=tracked_columns
        )
        self.register = KeyedTable(
            warehouse,
            f"{name}_accounts",
            schemas.MEMBERSHIPS,
            ["source_name"],
            [HOUSEHOLD],
        )
        self.table = KeyedTable(
            warehouse, name, schemas.RUNNING_CASHFLOW, [HOUSEHOLD, MONTH]
        )

    def follow(self, accounts: DataFrame) -> None:
        """Sync the account mapping (one scan if unchanged). Required before the first load."""
        memberships = accounts.select(*schemas.MEMBERSHIPS.names)
        self._post_pending()
        if not self.register.has(label := self.register.label_for(memberships)):
            self.register.mirror(memberships, label)
            self._post_pending()

    def absorb(self, silver_df: DataFrame, label: str | None = None) -> None:
        """Merge the rows and update the affected months, deleting any left with no transactions."""
        outranks_stored = canonical.DEDUP_ORDER.beats(STORED_PREFIX)
        self._post_pending()
        self.copies.merge(
            self._contributions(silver_df), label, update_if=outranks_stored
        )
        self._post_pending()

    def clear(self, label: str) -> None:
        """Delete all records and subtract them from the totals."""
        self._post_pending()
        self.copies.clear(label)
        self._post_pending()

    def read(self) -> DataFrame:
        """Return the cashflow totals for all rows merged so far."""
        return self.table.read().selectExpr(
            HOUSEHOLD,
            MONTH,
            "double(income_amount)",
            "double(real_spend_amount)",
            "double(income_amount - real_spend_amount) AS net_cashflow",
            "txn_count",
        )

    def _post_pending(self) -> None:
        """Apply pending transaction and account changes to the totals.

        Called before and after every write, so only the last write to either table can be pending.
        """
        updated_totals = {
            name: col(name) + stored_column(name)
            for name in (*self._MONEY, "txn_count")
        }
        merge_deltas = partial(
            self.table.merge, update=updated_totals, delete_if=col("txn_count") == 0
        )
        for label in self.copies.labels_missing_in(self.table):
            merge_deltas(
                self._movement(self.copies.changes(label), self.register.read()), label
            )
        for label in self.register.labels_missing_in(self.table):
            # The initial account mapping predates all records, so there is nothing to reassign.
            if label != self.register.labels[0]:
                merge_deltas(self._relocation(self.register.changes(label)), label)

    def _relocation(self, changed_accounts: DataFrame) -> DataFrame:
        """Compute the deltas that move each account's totals from its old to its new household."""
        new_household = when(col("action") != "delete", col(HOUSEHOLD))
        household_signs = stack(
            lit(2), new_household, lit(1), col(f"old_{HOUSEHOLD}"), lit(-1)
        )
        reassignments = changed_accounts.select(
            "source_name", household_signs.alias(HOUSEHOLD, "sign")
        ).dropna()
        aggregations = {
            name: total(col(name).cast(schemas.MONEY)) for name in self._MONEY
        }
        aggregations["txn_count"] = row_count()

        def apply_sign(name: str) -> Column:
            return when(col("sign") > 0, col(name)).otherwise(-col(name))

        return (
            self.copies.read()
            .groupBy("source_name", MONTH)
            .agg(*alias_columns(**aggregations))
            .join(reassignments, "source_name")
            .groupBy(HOUSEHOLD, MONTH)
            .agg(*(F.sum(apply_sign(name)).alias(name) for name in aggregations))
            .to(self.table.schema)
        )

    def _contributions(self, silver_df: DataFrame) -> DataFrame:
        """Return deduplicated records with their original values plus income and spend amounts."""
        deduped = canonical.build_deduped(silver_df, self.policy)
        amount_columns = {
            "income_amount": when(is_kind("income"), col("amount_abs")),
            "real_spend_amount": when(col("is_spend_target"), col("amount_abs")),
        }
        original_values = {
            name: col(f"{name}_before") for name in canonical.RECLASSIFIED_COLUMNS
        }
        return (
            canonical.classify(deduped, self.policy)
            .withColumns(amount_columns | original_values)
            .selectExpr(*deduped.columns, *amount_columns)
            .drop("amount_abs", "amount_signed")
        )

    def _movement(self, changed_records: DataFrame, accounts: DataFrame) -> DataFrame:
        def build_delta(prefix: str, sign: int) -> Column:
            fields = {name: col(prefix + name) for name in ("source_name", MONTH)}
            for name in self._MONEY:
                fields[name] = (col(prefix + name) * sign).cast(schemas.MONEY)
            return struct(*alias_columns(**fields, txn_count=lit(sign)))

        # An insert has no old values, so its reversing delta has a null account and is dropped.
        deltas = changed_records.select(
            inline(array(build_delta("", +1), build_delta("old_", -1)))
        )
        aggregations = {name: total(name) for name in (*self._MONEY, "txn_count")}
        return aggregate_by_household(deltas, accounts, [MONTH], aggregations).to(
            self.table.schema
        )


class IncrementalReviewQueue:
    """The queue of transactions awaiting manual review.

    The top-ranked record and latest decision for each key are retained indefinitely, so they can
    arrive in either order and with any delay between them.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, policy: Policy = DEFAULT_POLICY
    ):
        self.policy = policy
        schema = canonical.build_deduped(
            empty_dataframe(warehouse.spark, schemas.SILVER)
        ).schema
        self.copies = KeyedTable(warehouse, f"{name}_copies", schema, [DEDUP_KEY])
        self.winners = KeyedTable(
            warehouse, f"{name}_decisions", schemas.LATEST_DECISIONS, [DEDUP_KEY]
        )
        self.table = KeyedTable(warehouse, name, schemas.REVIEW_QUEUE, [DEDUP_KEY])

    def absorb(self, silver_df: DataFrame, decisions: DataFrame, label: str) -> None:
        """Upsert records and decisions, then re-evaluate the review status of each changed key."""
        deduped = canonical.build_deduped(silver_df, self.policy)
        latest_decisions = review.get_latest_decisions(decisions)
        self.copies.merge(
            deduped, label, update_if=canonical.DEDUP_ORDER.beats(STORED_PREFIX)
        )
        self.winners.merge(
            latest_decisions,
            label,
            update_if=review.LATEST_DECISION.beats(STORED_PREFIX),
        )
        changed_keys = union_by_name(
            table.changes(label).select(DEDUP_KEY)
            for table in (self.copies, self.winners)
        )
        ledger = canonical.classify(self.copies.lookup(changed_keys), self.policy)
        entries = review.build_queue_entries(ledger, self.winners.lookup(changed_keys))
        self.table.merge(entries, label, delete_if=~col("is_open"))

    def read(self) -> DataFrame:
        """Return the rows awaiting manual review."""
        return self.table.read()


class IncrementalReceipts:
    """The Bronze table and a running ingestion summary (receipt) for each statement file."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.lines = LineStore(warehouse)
        self.table = KeyedTable(warehouse, name, schemas.RECEIPTS, ["file_id"])

    def absorb(
        self, lines: DataFrame, files: DataFrame, label: str | None = None
    ) -> None:
        """Upsert the lines and recompute the summary of each file with pending Bronze changes."""
        self.lines.load(lines, files, label)
        has_no_lines = sum(col(f"{outcome}_count") for outcome in OUTCOMES) == 0
        for pending_label in self.lines.table.labels_missing_in(self.table):
            changed_files = self.lines.table.changes(pending_label).select("file_id")
            receipts = statements.summarize_lines(
                union_by_name([self.lines.of_same_files(changed_files), changed_files])
            )
            self.table.merge(receipts, pending_label, delete_if=has_no_lines)

    def read(self) -> DataFrame:
        """Return one ingestion summary per file."""
        return self.table.read()
