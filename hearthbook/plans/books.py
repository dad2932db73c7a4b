"""Job configuration and pipeline context: input tables, canonical stages and the warehouse."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import canonical
from hearthbook.policy import DEFAULT_POLICY, Policy
from hearthbook.sources.bundle import TableGroup
from hearthbook.sources.inputs import InputReader
from hearthbook.sources.warehouse import Warehouse
from hearthbook.vocabulary import (
    BUILD_SUFFIX,
    BUILD_TABLE_GROUP,
    CLASSIFIED_TABLE,
    DEDUP_KEY,
)


@dataclass(frozen=True)
class JobConfig:
    """Business rules and storage settings for a job.

    If no warehouse is given, the job performs a dry run against a new, empty warehouse.

    With ``last_build``, reports and checks read the stored ledger and Gold tables instead of
    recomputing them from Silver, which avoids their largest shuffle. Queries that inspect the
    dropped duplicates always read Silver.
    """

    warehouse: Warehouse | None = None
    policy: Policy = DEFAULT_POLICY
    last_build: bool = False


DRY_RUN_CONFIG = JobConfig()


class PipelineContext(InputReader):
    """Exposes each stage as a lazy plan, so a query computes only the stages and columns it uses."""

    def __init__(
        self, spark: SparkSession, data_dir: str, config: JobConfig = DRY_RUN_CONFIG
    ):
        super().__init__(spark, data_dir)
        self.policy, self.setup = config.policy, config

    @cached_property
    def warehouse(self) -> Warehouse:
        """The configured warehouse, or a new, empty one for a dry run."""
        return self.setup.warehouse or Warehouse.for_trial(self.spark)

    @cached_property
    def typed(self) -> DataFrame:
        """Typed rows within the analysis window, including duplicates."""
        return canonical.typed(self.silver, self.policy)

    @cached_property
    def keyed(self) -> DataFrame:
        """Typed rows with their deduplication key."""
        return canonical.with_dedup_key(self.typed)

    @cached_property
    def deduped(self) -> DataFrame:
        """Deduplicated rows, one per transaction."""
        if self.setup.last_build:
            return canonical.restore_deduped(self.classified)
        return canonical.build_deduped(self.silver, self.policy)

    @cached_property
    def classified(self) -> DataFrame:
        """The ledger with audit columns for the matched rules and originally ingested values."""
        if self.setup.last_build:
            return TableGroup(self.warehouse, BUILD_TABLE_GROUP).read(CLASSIFIED_TABLE)
        return canonical.classify(self.deduped, self.policy)

    @cached_property
    def ledger(self) -> DataFrame:
        """The ledger that all reports read."""
        return canonical.as_ledger(self.classified)

    def stored_gold(self, name: str) -> DataFrame | None:
        """Read a stored Gold table by its stable name, or return None if ``last_build`` is not set."""
        if not self.setup.last_build:
            return None
        return TableGroup(self.warehouse, BUILD_TABLE_GROUP).read(name + BUILD_SUFFIX)

    def ledger_values(self, *columns: str) -> DataFrame:
        """Select the deduplication key and ``columns`` without computing the full ledger.

        Only valid for source columns that no rule modifies.
        """
        if self.setup.last_build:
            return self.ledger.select(DEDUP_KEY, *columns)
        return canonical.select_best_values(self.keyed, [DEDUP_KEY], columns)
