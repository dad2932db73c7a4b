"""Directory helpers for Hadoop-compatible file systems, and scratch space on shared storage."""

import os
from contextlib import closing
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Sets the scratch directory in local mode when no checkpoint directory is configured.
LOCAL_SCRATCH_ENV_VAR = "HEARTHBOOK_LOCAL_SCRATCH"


@dataclass(frozen=True)
class Folder:
    """A path on HDFS, an object store or a local disk. It need not exist yet."""

    spark: SparkSession
    path: str

    def child(self, name: str) -> "Folder":
        """Return the child path with the given name."""
        return Folder(self.spark, f"{str(self.path).rstrip('/')}/{name}")

    def qualified(self) -> "Folder":
        """Return the absolute path including its scheme, as the catalog requires."""
        fs, path = self.hadoop()
        return Folder(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        """Return whether the path exists. Glob patterns are supported."""
        fs, path = self.hadoop()
        return bool(fs.globStatus(path))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        fs, path = self.hadoop()
        return fs.isFile(path)

    def listing(self) -> dict[str, float]:
        """Map each directory entry's name to its modification time in epoch seconds."""
        fs, path = self.hadoop()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def touch(self, name: str) -> None:
        """Write an empty file to the directory."""
        self.write_text(name, "")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the directory."""
        fs, path = self.child(name).hadoop()
        with closing(fs.create(path)) as file:
            file.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file from the directory, or return an empty string if it is missing."""
        fs, path = self.child(name).hadoop()
        if not fs.exists(path):
            return ""
        with closing(fs.open(path)) as file:
            return bytes(file.readAllBytes()).decode()

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(str(self.path))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def new_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A folder that nothing else uses, inside the one that ``spark.checkpoint.dir`` names."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return Folder(spark, checkpoint_dir or _fallback_scratch_root(spark)).child(
        f"hearthbook_{purpose}_{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch Parquet files that survive executor loss, and read it back.

    This truncates the lineage and gives Spark accurate sizes for choosing join strategies. Like
    Spark's own checkpoints, the files remain until the shared directory is cleared.
    """
    path = new_scratch_folder(rows.sparkSession, "scratch").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _fallback_scratch_root(spark: SparkSession) -> str:
    """Fall back to the warehouse directory, provided that all executors can access it."""
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return os.environ.get(
            LOCAL_SCRATCH_ENV_VAR, f"{warehouse_dir}/hearthbook-scratch"
        )
    if warehouse_dir.startswith(("file:", "/")):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return f"{warehouse_dir}/hearthbook-scratch"
