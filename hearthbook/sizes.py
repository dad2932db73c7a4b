"""DataFrame size estimates and partition counts from plan statistics, without running a job."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Compressed input size below which the overhead of another partition outweighs the benefit.
_BYTES_PER_PARTITION = 4 * 2**20

# Compressed input size that one task can sort in a few hundred megabytes of memory.
_SORTED_BYTES = 16 * 2**20

# Spark reports unknown sizes as a huge value, and may overestimate non-file sources.
_UNKNOWN_BYTES = 2**50
_MOST_PARTITIONS = 2**14


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which the deployment sizes for its largest data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(df: DataFrame) -> int:
    """Return the shuffle partition count, reduced for small inputs to as few as one per core."""
    max_partitions = shuffle_partitions(df.sparkSession)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if max_partitions <= num_cores:
        return max_partitions
    return min(
        max_partitions,
        max(num_cores, ceil(estimate_input_bytes(df) / _BYTES_PER_PARTITION)),
    )


def partitions_to_sort(df: DataFrame, expansion_factor: int = 1) -> int:
    """Return the fewest partitions that keep each task's sort small, or 1 if the size is unknown.

    ``expansion_factor`` is how many times larger the input becomes before it is sorted.
    """
    size_bytes = estimate_input_bytes(df) * expansion_factor
    return (
        min(_MOST_PARTITIONS, ceil(size_bytes / _SORTED_BYTES))
        if 0 < size_bytes < _UNKNOWN_BYTES
        else 1
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's input files."""
    scans = _optimized_plan(df).collectLeaves()
    return sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return _optimized_plan(df).stats().sizeInBytes() <= threshold


def _optimized_plan(df: DataFrame):
    """Get the optimized plan from the JVM, since PySpark exposes its statistics only as text."""
    return df._jdf.queryExecution().optimizedPlan()
