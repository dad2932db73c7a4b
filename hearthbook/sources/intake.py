"""Incremental ingestion that tracks which input files each job has processed."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from hearthbook.sources.database import Database
from hearthbook.sources.inputs import InputReader
from hearthbook.sources.tables import FULL_WRITE, AppendTable, Table


def iter_new_file_batches(
    reader: InputReader, table: str, database: Database, job_name: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(label, df)`` for each batch of unprocessed files. No other files are opened.

    A batch's files are logged before it is yielded, and it is committed once the next batch is
    requested. An interrupted batch is therefore replayed with the same label and the same rows.

    If a file was deleted or rewritten, the next batch is a full reload. Its label then starts
    with ``FULL_WRITE``, and the job must discard what it previously ingested.
    """
    current_files_df = reader.listing(table)
    file_log = AppendTable(database, f"{job_name}_files", current_files_df.schema)
    commit_log = Table(database, f"{job_name}_deliveries")

    label = f"delivery-{len(file_log.versions) + 1}"
    if not file_log.versions:
        file_log.append(current_files_df, label)
    elif not file_log.read().subtract(current_files_df).isEmpty():
        file_log.append(current_files_df, f"{FULL_WRITE}-{label}")
    elif not (new_files_df := current_files_df.subtract(file_log.read())).isEmpty():
        file_log.append(new_files_df, label)

    for label in file_log.labels_missing_in(commit_log):
        files = (
            file_log.added_by(label)
            .intersect(current_files_df)
            .select("path")
            .collect()
        )
        if files:
            escaped_paths = [
                re.sub(r"[][{}*?\\]", r"\\\g<0>", file.path) for file in files
            ]
            yield label, reader.read(table, escaped_paths)
        commit_log.mark(label)
