"""Versioned Parquet tables with atomic overwrites and appends, without a table format.

Each write goes to a new folder and is committed by creating a marker file. Files are never
overwritten or deleted, so a job can fail at any point, readers never see a partial write, and an
earlier version can be restored. An optional label lets a restarted job skip a committed write.

Each table has a single writer: jobs hold ``Warehouse.exclusive`` while opening and writing it.
"""

import json
import re
from collections.abc import Callable, Sequence
from functools import partial
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from hearthbook.sources.database import Database, quote_identifiers
from hearthbook.sources.lock import RunInProgressError

WRITE_ID = StructField("write_id", StringType())

# Label prefix for a write that contains a full snapshot of the table. Earlier writes are no longer
# read.
FULL_WRITE = "whole"

# Label for a write that compacts all writes since the last full write.
COMPACTED_WRITE = "folded"

# Metadata file needed to reopen the table in a later session.
LAYOUT = "_layout"

_VERSIONS_DIR = "_versions"


class VersionNotFoundError(LookupError):
    """Raised when the requested table version does not exist."""


class Version(NamedTuple):
    """A committed write. The fields are encoded in the name of its marker file."""

    number: int
    label: str
    write_id: str
    buckets: int


class StagedWrite(NamedTuple):
    """Written rows that can be validated but are not visible to readers until ``commit``."""

    rows: DataFrame
    commit: Callable[[], None]


class Table:
    """A folder of writes and its commit log."""

    def __init__(self, database: Database, name: str):
        self.spark = database.spark
        self.database = database
        self.name = name
        self.folder = database.tables_folder.child(name)
        markers = (
            marker.split(".") for marker in self.folder.child(_VERSIONS_DIR).listing()
        )
        self.versions = sorted(
            Version(int(number), label, write_id, int(num_buckets))
            for number, label, write_id, num_buckets in markers
        )
        self._by_label = {version.label: version for version in self.versions}

    @property
    def live_versions(self) -> list[Version]:
        """The versions that make up the current snapshot."""
        return _active_versions(self.versions)

    @property
    def labels(self) -> list[str]:
        """The committed labels, oldest first, excluding writes that only rewrote existing data."""
        return [
            label
            for label in self._by_label
            if label not in (FULL_WRITE, COMPACTED_WRITE)
        ]

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self._by_label

    def labels_missing_in(self, downstream: "Table") -> list[str]:
        """Return the labels that a downstream table has not processed yet, oldest first."""
        return [label for label in self.labels if not downstream.has(label)]

    def label_for(self, state_df: DataFrame) -> str:
        """Return the label for a write that depends on ``state_df``; new whenever its rows change."""
        (digest,) = state_df.agg(F.hex(bit_xor(xxhash64(*state_df.columns)))).first()
        label_match = (
            re.match(rf"\d+-{digest}\b", self.labels[-1]) if self.labels else None
        )
        return label_match[0] if label_match else f"{len(self.versions) + 1}-{digest}"

    def mark(self, label: str) -> None:
        """Commit the label without writing any rows."""
        self._commit(self.new_write_id(), label)

    def new_write_id(self) -> str:
        """Return a unique write ID that sorts after those of all committed writes."""
        return f"v{len(self.versions) + 1:010d}_{uuid4().hex[:12]}"

    def unused_folders(self) -> list[str]:
        """Return the write folders not referenced by the current or the previous snapshot."""
        retained_versions = (
            _active_versions(self._before_present_content()) + self.live_versions
        )
        write_paths = {
            self.folder.child(name).path
            for name in self.folder.listing()
            if "=" in name
        }
        return sorted(
            write_paths
            - {self._location(version.write_id) for version in retained_versions}
        )

    def _before_present_content(self) -> list[Version]:
        """Return the history before the current snapshot's original commit, even after a rollback."""
        base_write_id = self.live_versions[0].write_id if self.versions else None
        return list(
            takewhile(lambda version: version.write_id != base_write_id, self.versions)
        )

    def _keep_layout(self, schema: StructType, **table_options: Sequence[str]) -> None:
        if not self.versions:
            self.folder.write_text(
                LAYOUT, json.dumps({"schema": schema.jsonValue(), **table_options})
            )

    def _location(self, write_id: str) -> str:
        return self.folder.child(f"{WRITE_ID.name}={write_id}").path

    def _commit(
        self, write_id: str, label: str | None, num_buckets: int = 0
    ) -> Version:
        version = Version(
            len(self.versions) + 1, label or write_id, write_id, num_buckets
        )
        if not re.fullmatch(r"[A-Za-z0-9_-]+", version.label):
            raise ValueError(
                f"A label may hold only letters, digits, - and _, not {label!r}."
            )
        versions_dir = self.folder.child(_VERSIONS_DIR)
        if versions_dir.child(f"{version.number:010d}.*").exists():
            raise RunInProgressError(
                f"Another run has written {self.name} since this one opened it."
            )
        versions_dir.touch("{:010d}.{}.{}.{}".format(*version))
        self.versions.append(version)
        self._by_label[version.label] = version
        return version


class OverwriteTable(Table):
    """A table in which each write replaces the previous contents."""

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage a write without committing it."""
        write_id = self.new_write_id()
        df.write.parquet(self._location(write_id))
        staged_df = self.spark.read.schema(df.schema).parquet(self._location(write_id))
        return StagedWrite(staged_df, partial(self._switch_to, write_id, df.schema))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        staged_write = self.draft(df)
        staged_write.commit()
        return self.database.read(self.name)

    def read(self) -> DataFrame:
        """Read the current snapshot directly from storage. No catalog or lock is required."""
        if not self.versions:
            raise VersionNotFoundError(f"{self.folder.path} has not been written yet.")
        return self.spark.read.parquet(self._location(self.versions[-1].write_id))

    def reopen(self) -> DataFrame:
        """Like ``read``, but also re-register the table in case its catalog entry is stale or lost."""
        df = self.read()
        location = self._location(self.versions[-1].write_id)
        self.database.point_table(self.name, df.schema, location)
        return df

    def roll_back(self) -> DataFrame:
        """Roll back to the previous snapshot without copying any data."""
        earlier_versions = self._before_present_content()
        if not earlier_versions:
            raise VersionNotFoundError(f"{self.name} has no earlier version.")
        previous_write_id = earlier_versions[-1].write_id
        self._switch_to(
            previous_write_id,
            self.spark.read.parquet(self._location(previous_write_id)).schema,
        )
        return self.database.read(self.name)

    def _switch_to(self, write_id: str, schema: StructType) -> None:
        self._commit(write_id, FULL_WRITE)
        self.database.point_table(self.name, schema, self._location(write_id))


class AppendTable(Table):
    """A table made up of all writes since the last full write, with one partition per write."""

    def __init__(self, database: Database, name: str, schema: StructType):
        super().__init__(database, name)
        self.schema = schema.toNullable()
        self._keep_layout(schema)
        partitioned_schema = StructType([*schema, WRITE_ID])
        database.declare_partitioned_table(
            f"{name}_writes", partitioned_schema, self.folder.path, [WRITE_ID.name]
        )
        self._add_partitions(self.live_versions)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` atomically. This is a no-op if ``label`` is already committed."""
        if not self.has(label):
            write_id = self.new_write_id()
            df.to(self.schema).write.parquet(self._location(write_id))
            self._add_partitions([self._commit(write_id, label)])

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.database.read(self.name)

    def added_by(self, label: str) -> DataFrame:
        """Return the rows added by the write with this label."""
        location = self._location(self._by_label[label].write_id)
        return self.spark.read.schema(self.schema).parquet(location)

    def _add_partitions(self, versions: Sequence[Version]) -> None:
        writes_table = f"{self.name}_writes"
        live_versions = self.live_versions
        self.database.add_partitions(
            writes_table, ({WRITE_ID.name: version.write_id} for version in versions)
        )
        first_id, last_id = (
            (live_versions[0].write_id, live_versions[-1].write_id)
            if live_versions
            else ("", "")
        )
        self.database.define_view(
            self.name,
            f"SELECT {quote_identifiers(self.schema.names)} FROM {self.database.full_name(writes_table)}"
            f" WHERE write_id BETWEEN '{first_id}' AND '{last_id}'",
        )


def _active_versions(history: list[Version]) -> list[Version]:
    full_write_indices = [
        i for i, version in enumerate(history) if version.label.startswith(FULL_WRITE)
    ]
    since_full_write = history[max(full_write_indices, default=0) :]
    compaction_indices = [
        i
        for i, version in enumerate(since_full_write)
        if version.label == COMPACTED_WRITE
    ]
    return since_full_write[:1] + since_full_write[max(compaction_indices, default=1) :]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")
