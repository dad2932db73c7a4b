"""Registration of stored tables in the Spark catalog, for dashboards and SQL users."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, catalog
from pyspark.sql.types import StructType

from hearthbook.sources.folders import Folder


class Database:
    """A catalog database of external tables stored under ``root``.

    Storage is the source of truth. Catalog entries only point to it and are re-registered on every
    run, so losing a session or its catalog loses no data. A conflicting table or view is renamed
    to ``<name>_legacy_<time>``, because dropping it could destroy its data.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.name = spark, name
        self.root = Folder(spark, root).qualified()
        # Table names have no hyphens, so this can't collide with a managed table's directory.
        self.tables_folder = self.root.child("versioned-tables")
        self._mark = f"Kept by hearthbook in {self.root.path}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifiers(name.split('.'), '.')} LOCATION :root",
            {"root": self.root.path},
        )

    def full_name(self, name: str) -> str:
        """Return the quoted, fully qualified name."""
        return quote_identifiers([*self.name.split("."), name], ".")

    def has(self, name: str) -> bool:
        """Return whether a table or view with this name exists."""
        return self.spark.catalog.tableExists(self.full_name(name))

    def read(self, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.full_name(name))

    def point_table(self, name: str, schema: StructType, location: str) -> None:
        """Create or repoint a table at ``location``. Atomic if the schema is unchanged."""
        if self._claim(name, schema):
            statement = f"ALTER TABLE {self.full_name(name)} SET LOCATION :location"
            self.spark.sql(statement, {"location": location})
        else:
            self._create_table(name, schema, location)

    def declare_partitioned_table(
        self,
        name: str,
        schema: StructType,
        location: str,
        partition_by: Sequence[str],
        bucket_by: Sequence[str] = (),
        num_buckets: int = 0,
    ) -> None:
        """Register a partitioned table unless already registered. A new table has no partitions."""
        layout_ddl = f"PARTITIONED BY ({quote_identifiers(partition_by)})"
        if bucket_by:
            bucket_cols = quote_identifiers(bucket_by)
            layout_ddl += f" CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {num_buckets} BUCKETS"
        if not self._claim(name, schema):
            self._create_table(name, schema, location, layout_ddl)

    def add_partitions(
        self, name: str, partitions: Iterable[Mapping[str, str]]
    ) -> None:
        """Register partitions in the catalog. Values are not escaped, so they must be SQL-safe."""
        specs = [
            ", ".join(f"{key} = '{value}'" for key, value in p.items())
            for p in partitions
        ]
        if specs:
            partition_ddl = " ".join(f"PARTITION ({spec})" for spec in specs)
            self.spark.sql(
                f"ALTER TABLE {self.full_name(name)} ADD IF NOT EXISTS {partition_ddl}"
            )

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view, first renaming any table with the same name."""
        existing = self._holder(name)
        if existing is not None and existing.tableType != "VIEW":
            self._set_aside(existing)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name(name)} WITH SCHEMA EVOLUTION AS {query}"
        )

    def _holder(self, name: str) -> catalog.Table | None:
        return (
            self.spark.catalog.getTable(self.full_name(name))
            if self.has(name)
            else None
        )

    def _claim(self, name: str, schema: StructType) -> bool:
        """Return whether we own a table with this name and schema. Rename any conflicting entry."""
        existing = self._holder(name)
        if existing is None:
            return False
        is_owned = existing.description == self._mark
        if is_owned and _schema_to_ddl(self.read(name).schema) == _schema_to_ddl(
            schema
        ):
            return True
        self._set_aside(existing)
        return False

    def _create_table(
        self, name: str, schema: StructType, location: str, layout_ddl: str = ""
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE {self.full_name(name)} ({_schema_to_ddl(schema)})"
            f" USING parquet {layout_ddl} LOCATION :location COMMENT :mark",
            {"location": location, "mark": self._mark},
        )

    def _set_aside(self, existing: catalog.Table) -> None:
        object_type = "VIEW" if existing.tableType == "VIEW" else "TABLE"
        new_name = self.full_name(
            f"{existing.name}_legacy_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
        )
        self.spark.sql(
            f"ALTER {object_type} {self.full_name(existing.name)} RENAME TO {new_name}"
        )


def quote_identifiers(names: Iterable[str], separator: str = ", ") -> str:
    """Quote the names as SQL identifiers and join them with ``separator``."""
    return separator.join("`" + name.replace("`", "``") + "`" for name in names)


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quote_identifiers([field.name])} {field.dataType.simpleString()}"
        for field in schema
    )
