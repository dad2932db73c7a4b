"""Load CSV statement files into the two input tables that the statement jobs read.

Files are stored under ``<folder>/source_name=<account>/layout=<layout>/``. Lines are not parsed
here.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pandas_udf,
    replace,
    url_decode,
    xxhash64,
)

from hearthbook.functions import in_task
from hearthbook.functions.measures import row_count
from hearthbook.sources import schemas
from hearthbook.sources.folders import materialize
from hearthbook.sources.inputs import InputReader
from hearthbook.sources.lock import run_lock


class Uploads(NamedTuple):
    """Rows for ``statement_files`` and ``statement_lines``."""

    files: DataFrame
    lines: DataFrame


def read_uploads(spark: SparkSession, folder: str, encoding: str = "utf-8") -> Uploads:
    """Read each file and number its lines. The encoding must be an ASCII superset, such as cp932.

    The file ID is a hash of the path and modification time, so a replaced file counts as a new
    upload. Large files are read in several splits, and per-split line counts provide the offsets
    that keep line numbers consecutive.
    """
    text_df = spark.read.schema("value string, source_name string, layout string").text(
        folder
    )
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    # Materialize the positions, because they are only valid for the scan that generated them.
    raw_lines_df = materialize(
        text_df.select(
            xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
                "file_id"
            ),
            "source_name",
            "layout",
            file_name.alias("file_name"),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("uploaded_at"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            _decode_column("value", encoding).alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split")
    )
    offsets_df = (
        raw_lines_df.groupBy("file_id", "split")
        .agg(row_count().alias("lines"), F.max("position").alias("last_position"))
        .select(
            "file_id",
            "split",
            (cumulative_lines - col("last_position")).alias("offset"),
        )
    )
    lines_df = raw_lines_df.join(offsets_df, ["file_id", "split"]).selectExpr(
        "file_id", "int(position + offset) AS line_no", "line_text"
    )
    return Uploads(
        raw_lines_df.select(*schemas.INPUT_SCHEMAS["statement_files"].names).distinct(),
        lines_df,
    )


def add_uploads(inputs: InputReader, uploads: Uploads) -> None:
    """Append uploaded rows that are not yet in the input tables. Safe to rerun after a failure."""
    # Write files first, so that a running stream never sees a line without its layout.
    appends = [
        ("statement_files", uploads.files, ["file_id"]),
        ("statement_lines", uploads.lines, ["file_id", "line_no"]),
    ]
    with run_lock(inputs.folder.child("_locks/uploads")):
        for table, df, join_keys in appends:
            if inputs.location(table).exists():
                df = df.join(inputs.read(table), join_keys, "left_anti")
            df.write.parquet(inputs.location(table).path, mode="append")


def _decode_column(column: str, encoding: str) -> Column:
    if encoding == "utf-8":
        return make_valid_utf8(column)
    decode_udf = pandas_udf(lambda raw: in_task.decode(raw, encoding), schemas.STRING)
    return decode_udf(col(column).cast("binary"))
