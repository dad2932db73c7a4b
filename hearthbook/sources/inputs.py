"""Reader for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hearthbook.sources import schemas
from hearthbook.sources.database import quote_identifiers
from hearthbook.sources.folders import Folder
from hearthbook.sources.splits import read_in_small_splits


class InputReader:
    """Reads the input tables with their declared schemas, in batch or streaming mode."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Folder(spark, data_dir)

    def location(self, table: str) -> Folder:
        """Return the table's expected path."""
        return self.folder.child(f"{table}.parquet")

    def read(self, table: str, files: Sequence[str] = ()) -> DataFrame:
        """Lazily read the full table, or only the given files."""
        location = self.location(table)

        def scan(spark: SparkSession) -> DataFrame:
            reader = spark.read.schema(schemas.INPUT_SCHEMAS[table])
            if files and not location.is_file():
                return reader.option("basePath", location.path).parquet(*files)
            return reader.parquet(location.path)

        return self._open(table, scan)

    def in_sql(self, table: str) -> str:
        """Return a SQL table reference that is valid in any session and working directory."""
        return f"parquet.{quote_identifiers([self.location(table).qualified().path])}"

    def listing(self, *tables: str) -> DataFrame:
        """List the path, size and modification time of the tables' files without opening them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([self.location(table).path for table in tables])
        return files_df.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified"
        )

    def verified(self, table: str) -> DataFrame:
        """Like ``read``, but fail on a mistyped or missing column, which would read as nulls."""
        actual_schema = self.spark.read.parquet(self.location(table).path).schema
        schemas.validate_schema(table, actual_schema, schemas.INPUT_SCHEMAS[table])
        return self.read(table)

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        location = self.location(table)
        if location.is_file():
            # The file source only accepts directories and globs, so use a glob for a single file.
            location = self.folder.child(f"{{{table}}}.parquet")

        def scan(spark: SparkSession) -> DataFrame:
            reader = spark.readStream.schema(schemas.INPUT_SCHEMAS[table])
            if max_files_per_trigger is not None:
                reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
            return reader.parquet(location.path)

        return self._open(table, scan)

    def _open(self, table: str, scan: Callable[[SparkSession], DataFrame]) -> DataFrame:
        """Build the scan. Silver uses small splits, as each is fully sorted for deduplication."""
        is_silver = table == "silver_transactions"
        return read_in_small_splits(self.spark, scan) if is_silver else scan(self.spark)

    @cached_property
    def silver(self) -> DataFrame:
        """Silver transactions, with one row per transaction per load."""
        return self.read("silver_transactions")

    @cached_property
    def accounts(self) -> DataFrame:
        """Reference table of bank accounts and cards, with the household of each."""
        return self.read("source_accounts")

    @cached_property
    def runs(self) -> DataFrame:
        """The ingestion run log."""
        return self.read("ingest_runs")

    @cached_property
    def files(self) -> DataFrame:
        """One row per uploaded CSV statement."""
        return self.read("statement_files")

    @cached_property
    def lines(self) -> DataFrame:
        """The raw lines of the uploaded statements."""
        return self.read("statement_lines")

    @cached_property
    def decisions(self) -> DataFrame:
        """Manual review decisions for flagged transactions."""
        return self.read("review_decisions")

    @cached_property
    def proposed_rules(self) -> DataFrame:
        """Keyword rules that are being considered for adoption."""
        return self.read("proposed_rules")
