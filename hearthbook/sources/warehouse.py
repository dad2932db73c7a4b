"""Storage for job output: a shared folder and the catalog database that registers its tables."""

import json
import logging
from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthbook.sources.bundle import MANIFESTS_DIR, TableGroup
from hearthbook.sources.database import Database, quote_identifiers
from hearthbook.sources.folders import new_scratch_folder
from hearthbook.sources.keyed_table import KeyedTable
from hearthbook.sources.lock import run_lock
from hearthbook.sources.parallel import run_in_parallel
from hearthbook.sources.tables import (
    LAYOUT,
    FULL_WRITE,
    AppendTable,
    StagedWrite,
    OverwriteTable,
    Table,
)

_VIEWS_DIR = "_views"

# Replaces the database name in persisted views, since a later session may use a different name.
_DATABASE_PLACEHOLDER = "{database}."

_log = logging.getLogger(__name__)


class Warehouse(Database):
    """A database with locks that prevent concurrent runs of the same job."""

    def __init__(
        self, spark: SparkSession, root: str, name: str, lock_wait_seconds: float = 0
    ):
        super().__init__(spark, root, name)
        self.lock_wait_seconds = lock_wait_seconds

    @classmethod
    def for_trial(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        path = new_scratch_folder(spark, "trial").path
        return cls(spark, path, name=path.rpartition("/")[2])

    def exclusive(self, job: str) -> AbstractContextManager[None]:
        """Return a context manager that holds the exclusive lock for ``job`` in this warehouse."""
        return run_lock(self.root.child(f"_locks/{job}"), self.lock_wait_seconds)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df``, point the named table at the new data and return the stored rows."""
        return OverwriteTable(self, name).replace(df)

    def draft_all(self, tables: Mapping[str, DataFrame]) -> dict[str, StagedWrite]:
        """Stage writes to several tables in parallel without committing them."""

        def stage_table(name: str) -> StagedWrite:
            return OverwriteTable(self, name).draft(tables[name])

        return run_in_parallel(self.spark, tables, stage_table)

    def keep_view(self, name: str, query: str) -> None:
        """Create a view over stored tables and persist its definition for ``restore_names``."""
        self.define_view(name, query)
        views_dir = self.root.child(_VIEWS_DIR)
        query_template = query.replace(self._prefix(), _DATABASE_PLACEHOLDER)
        if views_dir.read_text(name) != query_template:
            views_dir.write_text(name, query_template)

    def restore_names(self) -> None:
        """Register all tables and views in a session whose catalog lacks them. Writes no data."""
        for table in self._tables():
            if not table.versions:
                continue
            if isinstance(table, TableGroup):
                table.reopen()
            elif layout := json.loads(table.folder.read_text(LAYOUT) or "{}"):
                schema = StructType.fromJson(layout.pop("schema"))
                (KeyedTable if layout else AppendTable)(
                    self, table.name, schema, **layout
                )
            elif table.versions[0].label == FULL_WRITE:
                OverwriteTable(self, table.name).reopen()
        views_dir = self.root.child(_VIEWS_DIR)
        for name in views_dir.listing():
            query = views_dir.read_text(name).replace(
                _DATABASE_PLACEHOLDER, self._prefix()
            )
            try:
                self.define_view(name, query)
            except AnalysisException as error:
                # A view's input may no longer exist, which must not block the remaining views.
                _log.warning(
                    "The view %s was not restored: %s", name, error.getMessage()
                )

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted write folders. Safe to delete while no job is running."""
        return [path for table in self._tables() for path in table.unused_folders()]

    def _tables(self) -> list[Table]:
        """List all tables, with table groups last so that their names override standalone tables."""
        names = sorted(self.tables_folder.listing())
        group_names = [
            name
            for name in names
            if MANIFESTS_DIR in self.tables_folder.child(name).listing()
        ]
        standalone_tables = [
            Table(self, name) for name in names if name not in group_names
        ]
        return [*standalone_tables, *(TableGroup(self, name) for name in group_names)]

    def _prefix(self) -> str:
        return quote_identifiers(self.name.split("."), ".") + "."
