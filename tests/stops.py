"""Fault injection helpers that simulate a crash before or after a job's table commits."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar
from unittest.mock import patch
from uuid import uuid4

from pyspark.errors import StreamingQueryException

from hearthbook.sources.tables import Table
from hearthbook.sources.warehouse import Warehouse

R = TypeVar("R")


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_at_write(number: int, recorded: bool) -> Iterator[None]:
    """Crash the job at write `number` (1-based): after the commit if `recorded`, else before it."""
    original_commit, writes = Table._commit, []

    def commit_or_crash(table: Table, *args, **kwargs):
        writes.append(table.name)
        if len(writes) != number:
            return original_commit(table, *args, **kwargs)
        if recorded:
            original_commit(table, *args, **kwargs)
        raise SimulatedCrash(table.name)

    with patch.object(Table, "_commit", commit_or_crash):
        try:
            yield
        except (SimulatedCrash, StreamingQueryException):
            if len(writes) != number:
                raise
        else:
            raise AssertionError(
                f"The job ended after {len(writes)} writes without being stopped."
            )


def reopen_in_new_session(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse directory under a new database name to simulate an empty catalog."""
    return Warehouse(warehouse.spark, warehouse.root.path, f"restarted_{uuid4().hex}")


def run_with_crashes(
    job: Callable[[Warehouse], R], warehouse: Warehouse, stops: list[tuple[int, bool]]
) -> R:
    """Crash the job at each of `stops`, with a fresh catalog each time, then run to completion."""
    for write_number, committed in stops:
        with stop_at_write(write_number, committed):
            job(reopen_in_new_session(warehouse))
    return job(warehouse)
