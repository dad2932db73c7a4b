"""``MERGE`` for plain Parquet: a table with one row per key, stored as a bucketed change log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from hearthbook.sizes import estimate_input_bytes, partitions_for, partitions_to_sort
from hearthbook.sources.database import Database, quote_identifiers
from hearthbook.sources.folders import Folder
from hearthbook.sources.tables import (
    COMPACTED_WRITE,
    FULL_WRITE,
    WRITE_ID,
    Table,
    Version,
    empty_dataframe,
)

# Prefix that distinguishes target columns from source columns during a merge.
STORED_PREFIX = "stored_"

# Compressed input size whose keys fit in a task's memory. A hash join cannot spill.
_HASHED_BYTES_PER_BUCKET = 32 * 2**20

# Maximum number of keys pushed down to the scan for bucket pruning and page skipping.
_NAMED_KEYS = 256

_IS_PRESENT = "recency = 1 AND action != 'delete'"


def stored_column(column: str) -> Column:
    """Reference a column of the matching target row during a merge."""
    return col(STORED_PREFIX + column)


class KeyedTable(Table):
    """A merge-on-read table with row-level upserts and deletes, exposed as a view of the same name.

    A merge writes only changed rows. All writes are bucketed and sorted by the key, so stored rows
    are never shuffled, either on read or when joined to source rows. After ``max_changes`` merges,
    the deltas are compacted into one write. The table is fully rewritten once the deltas reach a
    quarter of its size, and before a load that needs more buckets.

    Key columns must not be null. For the columns in ``remember``, each change also records the
    previous value as ``old_<column>``.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType,
        key: Sequence[str],
        remember: Sequence[str] = (),
        max_changes: int = 32,
    ):
        super().__init__(database, name)
        self.schema = schema
        self.key = list(key)
        self.max_changes = max_changes
        self._old = {
            name: StructField(f"old_{name}", schema[name].dataType) for name in remember
        }
        self._change = StructType([*schema, *self._old.values()]).add(
            "action", StringType()
        )
        self._declared: dict[int, set[str]] = {}
        self._keep_layout(schema, key=key, remember=remember)
        if self.versions:
            self._define_view()

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later merges."""
        return (
            self.database.read(self.name)
            if self.versions
            else empty_dataframe(self.spark, self.schema)
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys.

        If the keys fit in memory, each bucket is filtered by a shuffle hash join with the keys as
        the build side, so only the matching changes are sorted.
        """
        if not self.versions:
            return self.read()
        bucketed_keys_df = self._by_bucket(keys_df.select(*self.key))
        if (
            estimate_input_bytes(keys_df)
            <= self.versions[-1].buckets * _HASHED_BYTES_PER_BUCKET
        ):
            bucketed_keys_df = bucketed_keys_df.hint("shuffle_hash")
        log_df = self._logged(self.live_versions)
        leading_key = self.key[0]
        key_values = [
            value
            for (value,) in keys_df.select(leading_key).distinct().take(_NAMED_KEYS + 1)
        ]
        if len(key_values) <= _NAMED_KEYS:
            log_df = log_df.filter(col(leading_key).isin(key_values))
        matched_df = log_df.join(bucketed_keys_df, self.key, "left_semi")
        latest_df = matched_df.selectExpr("*", self._recency()).filter(_IS_PRESENT)
        return latest_df.selectExpr(*self.schema.names)

    def changes(self, label: str) -> DataFrame:
        """Return the rows written by one merge, with an ``action`` of insert, update or delete."""
        return self._logged([self._by_label[label]])

    def merge(
        self,
        source_df: DataFrame,
        label: str | None = None,
        *,
        update: Mapping[str, Column] | None = None,
        update_if: Column | None = None,
        delete_if: Column | None = None,
    ) -> None:
        """Atomically upsert the source rows (one per key). No-op if ``label`` is already committed.

        Unmatched rows are inserted. Matched rows have ``update`` applied first, then replace the
        target row if ``update_if`` is true (by default, if the two differ). Rows that satisfy
        ``delete_if`` delete their key instead. All three can use ``stored_column``.
        """
        if self.has(label):
            return
        is_delete = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        if not self.versions:
            self._write(
                self._as_inserts(source_df.filter(~is_delete)),
                label,
                _estimate_bucket_count(source_df),
            )
            return
        self._compact_if_due(buckets_wanted=_estimate_bucket_count(source_df))
        if update_if is None:
            update_if = self._whole_row("") != self._whole_row(STORED_PREFIX)
        changes_df = self._as_changes(source_df, update or {}, update_if, is_delete)
        self._write(changes_df, label, self.versions[-1].buckets)

    def mirror(
        self,
        source_df: DataFrame,
        label: str | None = None,
        update: Mapping[str, Column] | None = None,
    ) -> None:
        """Upsert the source rows and delete keys missing from the source, in a single write."""
        deleted_keys_df = (
            self.read().select(*self.key).join(source_df, self.key, "left_anti")
        )
        flagged_df = source_df.unionByName(
            deleted_keys_df.withColumn("_gone", lit(True)), allowMissingColumns=True
        )
        self.merge(flagged_df, label, update=update, delete_if=col("_gone"))

    def clear(self, label: str) -> None:
        """Delete all rows, logging the deletes so that derived tables can retract the rows."""
        self.mirror(empty_dataframe(self.spark, self.schema), label)

    def _compact_if_due(self, buckets_wanted: int) -> None:
        base, *deltas = self.live_versions
        num_buckets = base.buckets
        needs_rebucketing = buckets_wanted >= 2 * base.buckets
        if len(deltas) < self.max_changes and not needs_rebucketing:
            return
        if not needs_rebucketing and 4 * self._bytes(deltas) < self._bytes([base]):
            changes_df = self._logged(deltas).selectExpr("*", self._recency())
            self._write(changes_df.filter("recency = 1"), COMPACTED_WRITE, num_buckets)
        else:
            snapshot_df = self.read()
            num_buckets = max(
                num_buckets, buckets_wanted, _estimate_bucket_count(snapshot_df)
            )
            self._write(self._as_inserts(snapshot_df), FULL_WRITE, num_buckets)

    def _bytes(self, versions: Sequence[Version]) -> int:
        return estimate_input_bytes(self._logged(versions))

    def _as_inserts(self, df: DataFrame) -> DataFrame:
        null_old_values = {field.name: lit(None) for field in self._old.values()}
        return df.withColumns({**null_old_values, "action": lit("insert")})

    def _as_changes(
        self,
        source_df: DataFrame,
        update: Mapping[str, Column],
        update_if: Column,
        is_delete: Column,
    ) -> DataFrame:
        # A key lookup scans the source twice, which only pays off when the target is larger.
        is_source_smaller = estimate_input_bytes(source_df) < estimate_input_bytes(
            self.read()
        )
        target_df = self.lookup(source_df) if is_source_smaller else self.read()
        prefixed_target_df = target_df.toDF(
            *(STORED_PREFIX + name for name in target_df.columns)
        )
        is_new = stored_column(self.key[0]).isNull()
        updated_values = {
            name: when(is_new, col(name)).otherwise(
                value.cast(self.schema[name].dataType)
            )
            for name, value in update.items()
        }
        action = (
            when(is_new, when(~is_delete, "insert"))
            .when(is_delete, "delete")
            .when(update_if, "update")
        )
        old_values = {
            field.name: stored_column(name) for name, field in self._old.items()
        }
        return (
            self._by_bucket(source_df)
            .join(
                prefixed_target_df,
                [col(name) == stored_column(name) for name in self.key],
                "left",
            )
            .withColumns(updated_values)
            .withColumns({**old_values, "action": action})
            .filter("action IS NOT NULL")
        )

    def _write(
        self, changes_df: DataFrame, label: str | None, num_buckets: int
    ) -> None:
        write_id = self.new_write_id()
        bucketed_df = self._by_bucket(changes_df, num_buckets)
        writer = bucketed_df.selectExpr(*self._change.names, f"'{write_id}'").write
        writer.insertInto(self.database.full_name(self._log_table(num_buckets)))
        if (
            label
            or not self.versions
            or Folder(self.spark, self._location(write_id)).listing()
        ):
            self._declared[num_buckets].add(write_id)
            self._commit(write_id, label, num_buckets)
            self._define_view()

    def _by_bucket(self, df: DataFrame, num_buckets: int | None = None) -> DataFrame:
        """Repartition by key, one partition per bucket. Spark skips the shuffle if redundant."""
        return df.repartition(num_buckets or self.versions[-1].buckets, *self.key)

    def _define_view(self) -> None:
        live_versions = self.live_versions
        log_table = self.database.full_name(
            self._log_table(live_versions[0].buckets, live_versions)
        )
        self.database.define_view(
            self.name,
            f"SELECT {quote_identifiers(self.schema.names)}"
            f" FROM (SELECT *, {self._recency()} FROM {log_table} WHERE {_write_id_predicate(live_versions)})"
            f" WHERE {_IS_PRESENT}",
        )

    def _recency(self) -> str:
        """Return SQL that ranks each key's changes, latest first. A single write needs no sort."""
        if len(self.live_versions) == 1:
            return "1 AS recency"
        return f"row_number() OVER (PARTITION BY {quote_identifiers(self.key)} ORDER BY write_id DESC) recency"

    def _logged(self, versions: Sequence[Version]) -> DataFrame:
        log_df = self.database.read(self._log_table(versions[0].buckets, versions))
        # The second filter is a no-op workaround: Spark 4.1 wrongly treats a union of unfiltered
        # bucketed scans as bucketed, and then groups its rows incorrectly.
        return log_df.filter(_write_id_predicate(versions)).filter("action IS NOT NULL")

    def _log_table(
        self, num_buckets: int, required_versions: Sequence[Version] = ()
    ) -> str:
        """Register the change log table and return its name. Bucketing requires a catalog table."""
        name = f"{self.name}_log_{num_buckets}"
        if num_buckets not in self._declared:
            schema = StructType([*self._change, WRITE_ID])
            self.database.declare_partitioned_table(
                name, schema, self.folder.path, [WRITE_ID.name], self.key, num_buckets
            )
        registered_ids = self._declared.setdefault(num_buckets, set())
        missing_ids = {
            version.write_id for version in required_versions
        } - registered_ids
        self.database.add_partitions(
            name, ({WRITE_ID.name: write_id} for write_id in missing_ids)
        )
        registered_ids.update(missing_ids)
        return name

    def _whole_row(self, prefix: str) -> Column:
        return struct(*(col(prefix + name).alias(name) for name in self.schema.names))


def _estimate_bucket_count(df: DataFrame) -> int:
    """Estimate the bucket count. One task sorts each bucket, so it can exceed shuffle partitions."""
    return max(partitions_for(df), partitions_to_sort(df))


def _write_id_predicate(versions: Sequence[Version]) -> str:
    write_ids = ", ".join(f"'{version.write_id}'" for version in versions)
    return f"write_id IN ({write_ids})"
