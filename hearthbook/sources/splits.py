"""Size input splits and shuffle partitions to fit in task memory, regardless of table size."""

from collections.abc import Callable, Mapping
from contextlib import suppress
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hearthbook.sizes import (
    estimate_input_bytes,
    partitions_to_sort,
    shuffle_partitions,
)
from hearthbook.sources.folders import new_scratch_folder

# During a sort, transactions take 20 to 30 times their Parquet size in memory.
_SPLIT_BYTES = 16 * 2**20

# Adaptive query execution coalesces small shuffle partitions up to the size in this setting.
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def read_in_small_splits(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the result of ``scan`` as a DataFrame in ``spark``, with splits of a few megabytes.

    By default, splits grow with the table up to 128 MB. Their size is configured by the session
    that opened the files, so a cloned session opens them and the caller's config is unchanged.
    """
    df = scan(spark)
    if not df.isStreaming and estimate_input_bytes(df) <= _SPLIT_BYTES:
        return df
    split_bytes = min(_SPLIT_BYTES, spark._jconf.filesMaxPartitionBytes())
    scan_session = _clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
    )
    return _transfer_to_session(spark, scan(scan_session))


def scale_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Scale the shuffle partitions of the plan's aggregations, joins and sorts to its input size.

    If the session already has enough shuffle partitions, the DataFrame stays lazy. Otherwise it is
    materialized immediately.
    """
    if df.isStreaming or partitions_to_sort(df) <= shuffle_partitions(df.sparkSession):
        return df
    return materialize_with_scaled_shuffle(df)


def materialize_with_scaled_shuffle(
    df: DataFrame, expansion_factor: int = 1
) -> DataFrame:
    """Like ``materialize``, but size shuffles by the input and read the result in small splits.

    A ``repartition`` would run before partial aggregation and send all rows of a hot key to one
    task. Instead, the same plan runs in a cloned session with more shuffle partitions.
    """
    spark, schema = df.sparkSession, df.schema
    num_partitions = partitions_to_sort(df, expansion_factor)
    if num_partitions > shuffle_partitions(spark):
        df = _transfer_to_session(_session_with_partitions(spark, num_partitions), df)
    path = new_scratch_folder(spark, "scratch").path
    df.write.parquet(path)
    return read_in_small_splits(
        spark, lambda session: session.read.schema(schema).parquet(path)
    )


def _session_with_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    advisory_bytes = min(
        _SPLIT_BYTES, parse_bytes(spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY))
    )
    return _clone_session(
        spark,
        {
            "spark.sql.shuffle.partitions": num_partitions,
            _ADVISORY_PARTITION_SIZE_KEY: advisory_bytes,
        },
    )


def _clone_session(spark: SparkSession, overrides: Mapping[str, int]) -> SparkSession:
    clone = spark.newSession()
    # PySpark binds ``RDD.toDF`` to the most recently wrapped session, which must be the caller's.
    SparkSession(spark.sparkContext, spark._jsparkSession)
    for key, value in spark.conf.getAll.items() - clone.conf.getAll.items():
        # A repeated ``getOrCreate`` can leave static configs in a session, and these cannot be set.
        with suppress(AnalysisException):
            clone.conf.set(key, value)
    for key, value in overrides.items():
        clone.conf.set(key, value)
    return clone


def _transfer_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    view = f"hearthbook_scan_{uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
