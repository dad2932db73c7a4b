"""Split Silver into incremental loads and find replacement rows when runs are rolled back."""

from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, some

from hearthbook.functions.choices import first_match
from hearthbook.operators import canonical
from hearthbook.operators.groups import prefilter_group_candidates
from hearthbook.policy import Policy
from hearthbook.sizes import will_be_broadcast
from hearthbook.sources.folders import materialize
from hearthbook.vocabulary import DEDUP_KEY


class Load(NamedTuple):
    """A batch of Silver rows from runs that started between two boundaries, numbered from 1."""

    number: int
    rows: DataFrame


def split_by_run_start(
    silver: DataFrame, runs: DataFrame, boundaries: Sequence[date]
) -> Iterator[Load]:
    """Yield non-empty loads: one per boundary, then a final one for later and unregistered runs."""
    numbered_boundaries = enumerate(sorted(boundaries), start=1)
    cases = (
        (col("started_at") < boundary, number)
        for number, boundary in numbered_boundaries
    )
    load_number = first_match(cases, len(boundaries) + 1)
    run_starts = runs.select("run_id", "started_at")
    run_id_ranges = (
        silver.select("run_id")
        .distinct()
        .join(run_starts, "run_id", "left")
        .groupBy(load_number)
        .agg(F.min("run_id"), F.max("run_id"), some(isnull("run_id")))
    )
    for number, min_run_id, max_run_id, has_null in sorted(run_id_ranges.collect()):
        # Silver is written run by run, so Parquet predicate pushdown skips most of the other loads.
        in_run_range = col("run_id").between(min_run_id, max_run_id) | (
            isnull("run_id") & has_null
        )
        candidates = silver.filter(in_run_range).join(run_starts, "run_id", "left")
        yield Load(
            number, candidates.filter(load_number == number).select(silver.columns)
        )


def filter_as_of(silver: DataFrame, runs: DataFrame, day: date) -> DataFrame:
    """Return the rows from registered runs that started before ``day``."""
    return silver.join(runs.filter(col("started_at") < day), "run_id", "left_semi")


def successors(
    ledger: DataFrame, silver: DataFrame, runs: DataFrame, policy: Policy
) -> DataFrame:
    """Return a replacement for each ledger row that was loaded by one of ``runs``.

    The replacement is the highest-ranked duplicate from the other runs. If there is none, every
    column except the key is null. The duplicates are materialized so that no task has to scan
    Silver and merge at the same time.
    """
    withdrawn_keys = materialize(
        ledger.join(runs, "run_id", "left_semi").select(DEDUP_KEY)
    )
    remaining_df = canonical.filter_to_window(
        silver.join(runs, "run_id", "left_anti"), policy
    )
    keyed_df = canonical.with_dedup_key(remaining_df)
    if not will_be_broadcast(withdrawn_keys):
        keyed_df = prefilter_group_candidates(
            keyed_df, [DEDUP_KEY], canonical.DEDUP_ORDER.best_first()
        )
    # Unique keys make an inner join safe. Spark would push a semi join below the prefilter shuffle.
    candidates = materialize(keyed_df.join(withdrawn_keys, DEDUP_KEY))
    replacements = canonical.as_ledger(
        canonical.classify(canonical.deduplicate(candidates), policy)
    )
    return materialize(withdrawn_keys.join(replacements, DEDUP_KEY, "left"))
