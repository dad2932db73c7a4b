"""Groups of tables that are published and rolled back atomically."""

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hearthbook.sources.database import quote_identifiers
from hearthbook.sources.parallel import run_in_parallel
from hearthbook.sources.tables import (
    FULL_WRITE,
    WRITE_ID,
    VersionNotFoundError,
    Table,
    Version,
)

MANIFESTS_DIR = "_manifests"


class ManifestEntry(NamedTuple):
    """A reference to one write of a table. An empty ``write_id`` means the table has no rows."""

    write_id: str
    schema: StructType


class TableGroup(Table):
    """A group of tables in which each version is a manifest mapping every table to one write.

    In the catalog, the manifest is a one-row view named after the group, and each table is a view
    of the write it references. Replacing the manifest view switches all tables atomically.
    """

    def draft(
        self, tables: Mapping[str, DataFrame], write_id: str
    ) -> dict[str, ManifestEntry]:
        """Stage the tables in parallel without publishing them."""

        def write_table(name: str) -> None:
            tables[name].write.parquet(self._path(name, write_id))

        run_in_parallel(self.spark, tables, write_table)
        return {name: ManifestEntry(write_id, df.schema) for name, df in tables.items()}

    def publish(self, manifest: Mapping[str, ManifestEntry]) -> None:
        """Publish the staged writes as a full version. Tables not in ``manifest`` become empty."""
        empty_entries = {
            name: ManifestEntry("", entry.schema)
            for name, entry in self.parts().items()
        }
        self._switch_to(empty_entries | manifest, FULL_WRITE)

    def amend(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table in the current manifest and return its stored rows."""
        self._switch_to(
            self.parts() | self.draft({name: df}, self.new_write_id()), "amended"
        )
        return self.read(name)

    def roll_back(self) -> None:
        """Undo the last ``publish``. This is an idempotent, metadata-only operation."""
        previous_versions = self._before_present_content()
        if not previous_versions:
            raise VersionNotFoundError(f"{self.name} has no earlier version.")
        self._commit(previous_versions[-1].write_id, "rolled_back")
        self.reopen()

    def parts(self) -> dict[str, ManifestEntry]:
        """Return the current manifest, which may be empty."""
        return self._manifest(self.versions)

    def read(
        self, name: str, manifest: Mapping[str, ManifestEntry] | None = None
    ) -> DataFrame:
        """Read a table from the current or a staged manifest. Needs no catalog or lock."""
        manifest = manifest or self.parts()
        location = self.location(name, manifest)
        return self.spark.read.schema(manifest[name].schema).parquet(location)

    def location(self, name: str, manifest: Mapping[str, ManifestEntry]) -> str:
        """Return the data directory of a table in the manifest."""
        if name not in manifest or not manifest[name].write_id:
            raise VersionNotFoundError(
                f"{name} has not been written to {self.folder.path} yet."
            )
        return self._path(name, manifest[name].write_id)

    def reopen(self) -> None:
        """Register the tables and views, restoring any stale or missing catalog entries."""
        manifest, database = self.parts(), self.database

        def register_write(name: str) -> None:
            schema = StructType([*manifest[name].schema, WRITE_ID])
            location = self.folder.child(name)
            writes_table = f"{name}_writes"
            database.declare_partitioned_table(
                writes_table, schema, location.path, [WRITE_ID.name]
            )
            if manifest[name].write_id:
                database.add_partitions(
                    writes_table, [{WRITE_ID.name: manifest[name].write_id}]
                )

        def define_view(name: str) -> None:
            write_id_query = (
                f"SELECT write_ids['{name}'] FROM {database.full_name(self.name)}"
            )
            columns = quote_identifiers(manifest[name].schema.names)
            writes_table = database.full_name(f"{name}_writes")
            database.define_view(
                name,
                f"SELECT {columns} FROM {writes_table} WHERE write_id = ({write_id_query})",
            )

        run_in_parallel(self.spark, manifest, register_write)
        map_args = ", ".join(
            f"'{name}', '{entry.write_id}'" for name, entry in manifest.items()
        )
        database.define_view(self.name, f"SELECT map({map_args}) AS write_ids")
        run_in_parallel(self.spark, manifest, define_view)

    def unused_folders(self) -> list[str]:
        """List write directories used by neither the current manifest nor the rollback target."""
        retained_entries = [
            *self.parts().items(),
            *self._manifest(self._before_present_content()).items(),
        ]
        table_dirs = [
            self.folder.child(name) for name in self.folder.listing() if name[0] != "_"
        ]
        write_paths = {
            table_dir.child(write_dir).path
            for table_dir in table_dirs
            for write_dir in table_dir.listing()
        }
        return sorted(
            write_paths
            - {self._path(name, entry.write_id) for name, entry in retained_entries}
        )

    def _switch_to(self, manifest: Mapping[str, ManifestEntry], label: str) -> None:
        manifest_id = self.new_write_id()
        entries = {
            name: [entry.write_id, entry.schema.jsonValue()]
            for name, entry in manifest.items()
        }
        self.folder.child(MANIFESTS_DIR).write_text(manifest_id, json.dumps(entries))
        self._commit(manifest_id, label)
        self.reopen()

    def _manifest(self, history: list[Version]) -> dict[str, ManifestEntry]:
        manifest_json = (
            self.folder.child(MANIFESTS_DIR).read_text(history[-1].write_id)
            if history
            else "{}"
        )
        entries = json.loads(manifest_json).items()
        return {
            name: ManifestEntry(write_id, StructType.fromJson(schema))
            for name, (write_id, schema) in entries
        }

    def _path(self, name: str, write_id: str) -> str:
        return self.folder.child(f"{name}/{WRITE_ID.name}={write_id}").path
