"""The Bronze table of statement lines, shared by the batch and streaming jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthbook.operators.statement_parsing import (
    LINE_KEY,
    REJECTED_COLUMNS,
    accepted,
    parse_lines,
    rejected,
)
from hearthbook.plans.books import PipelineContext
from hearthbook.sources import schemas
from hearthbook.sources.folders import materialize
from hearthbook.sources.inputs import InputReader
from hearthbook.sources.keyed_table import KeyedTable
from hearthbook.sources.warehouse import Warehouse


class LineStore:
    """A table with one row per statement line and its latest parse outcome.

    Accepted and quarantined lines share one table, so a load updates both atomically and a line
    leaves quarantine as soon as its file appears in the file metadata.
    """

    JOB = "statements"
    TABLE = "statement_bronze_lines"
    QUARANTINE = "statement_quarantine"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = KeyedTable(warehouse, self.TABLE, schemas.PARSED_LINES, LINE_KEY)

    def load(
        self, lines: DataFrame, files: DataFrame, label: str | None = None
    ) -> None:
        """Parse the lines and upsert those that are new or whose parse result has changed."""
        self.table.merge(parse_lines(lines, files), label)
        self._name_quarantine()

    def catch_up(self, inputs: InputReader) -> None:
        """Sync the table to mirror the input, skipping the read and write if no file changed."""
        label = self.table.label_for(
            inputs.listing("statement_lines", "statement_files")
        )
        if not self.table.has(label):
            self.table.mirror(parse_lines(inputs.lines, inputs.files), label)
        self._name_quarantine()

    def accepted(self) -> DataFrame:
        """Return the stored lines that parsed successfully."""
        return accepted(self.table.read())

    def quarantine(self) -> DataFrame:
        """Return the stored lines that failed to parse."""
        return rejected(self.table.read())

    def of_same_files(self, lines: DataFrame) -> DataFrame:
        """Return all stored lines whose ``file_id`` appears in ``lines``.

        The IDs are materialized first so Spark can broadcast them if the set is small. The table
        is sorted by file, so filtering on the ID range also enables Parquet data skipping.
        """
        file_ids = materialize(lines.select("file_id").distinct())
        min_id, max_id = file_ids.agg(F.min("file_id"), F.max("file_id")).first()
        lines_in_range = self.table.read().filter(
            col("file_id").between(min_id, max_id)
        )
        return lines_in_range.join(file_ids, "file_id", "left_semi")

    def _name_quarantine(self) -> None:
        self.warehouse.keep_view(
            self.QUARANTINE,
            f"SELECT {', '.join(REJECTED_COLUMNS)} FROM {self.warehouse.full_name(self.TABLE)}"
            " WHERE outcome = 'rejected'",
        )


@contextmanager
def loaded_bronze(books: PipelineContext) -> Iterator[LineStore]:
    """Sync Bronze with the current inputs and yield it while holding the statement job lock."""
    with books.warehouse.exclusive(LineStore.JOB):
        bronze = LineStore(books.warehouse)
        bronze.catch_up(books)
        yield bronze
