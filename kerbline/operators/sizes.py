"""Access the optimizer's size estimates, which ``explain("cost")`` prints but PySpark has no API for.

The estimates are only used to choose between equivalent plans, so they never affect results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Matches all joins except semi and anti joins, and all generators except those over a fixed-length array.
_ROW_EXPANSION_PATTERN = re.compile(
    r"\bJoin (?!LeftSemi|LeftAnti)|\bGenerate (?!\w+\(array\()"
)

# Ratio of a report's size in sort buffers and hash tables to its size on disk (about five bytes).
_MEMORY_EXPANSION_FACTOR = 32

# Without statistics, the optimizer's estimate starts from Long.MaxValue.
_UNKNOWN_SIZE_BYTES = 2**56

# Approximate ratio of a report's shuffle size to its size on disk.
_SHUFFLE_EXPANSION_FACTOR = 4

# Capped because each pass is a full table scan.
_MAX_SCAN_PASSES = 8

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def broadcast_threshold(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer would broadcast ``df`` without a hint."""
    return _plan_size_bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= broadcast_threshold(df)


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is too small for skew to matter: its inputs are small and no operator can multiply rows."""
    if largest_input_bytes(df) > broadcast_threshold(df):
        return False
    return not _ROW_EXPANSION_PATTERN.search(
        df._jdf.queryExecution().analyzed().toString()
    )


def is_known_empty(df: DataFrame) -> bool:
    """Return whether the optimizer can determine that ``df`` is empty without running a job."""
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan()) == 0


def largest_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size()))


def estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate the number of tasks that scan the largest input table of ``df``."""
    return largest_input_bytes(df) // _max_partition_bytes(df.sparkSession)


def estimate_sort_tasks(df: DataFrame) -> int | None:
    """Estimate the tasks needed to sort the largest input of ``df`` in memory; None if it is small or of unknown size.

    Spark coalesces shuffle partitions by compressed size, which for sensor reports means millions of rows per task.
    """
    spark = df.sparkSession
    input_bytes = largest_input_bytes(df)
    num_tasks = (
        input_bytes * _MEMORY_EXPANSION_FACTOR // _advisory_partition_bytes(spark)
    )
    if (
        num_tasks <= spark.sparkContext.defaultParallelism
        or input_bytes >= _UNKNOWN_SIZE_BYTES
    ):
        return None
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(num_tasks, num_partitions), _MEMORY_EXPANSION_FACTOR * num_partitions
    )


@contextmanager
def short_scans(df: DataFrame) -> Iterator[None]:
    """Temporarily cap the input split size for a large table so each split fits the advisory shuffle partition size.

    A normal-sized split holds tens of millions of reports, which spill when sorted for a shuffle.
    """
    spark = df.sparkSession
    if not estimate_sort_tasks(df):
        yield
        return
    previous_setting = spark.conf.get(_MAX_PARTITION_BYTES_KEY, None)
    split_bytes = _max_partition_bytes(spark)
    spark.conf.set(
        _MAX_PARTITION_BYTES_KEY, min(split_bytes, _target_split_bytes(spark))
    )
    try:
        yield
    finally:
        if previous_setting is None:
            spark.conf.unset(_MAX_PARTITION_BYTES_KEY)
        else:
            spark.conf.set(_MAX_PARTITION_BYTES_KEY, previous_setting)


def estimate_scan_passes(df: DataFrame) -> int:
    """Estimate the passes needed to subdivide each split of the largest input of ``df`` to the ``short_scans`` size."""
    spark = df.sparkSession
    input_bytes = largest_input_bytes(df)
    if input_bytes >= _UNKNOWN_SIZE_BYTES:
        return 1
    split_bytes = min(
        _max_partition_bytes(spark),
        input_bytes // spark.sparkContext.defaultParallelism,
    )
    return min(split_bytes // _target_split_bytes(spark) + 1, _MAX_SCAN_PASSES)


def _target_split_bytes(spark: SparkSession) -> int:
    return _advisory_partition_bytes(spark) // _SHUFFLE_EXPANSION_FACTOR + 1


def _max_partition_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _advisory_partition_bytes(spark: SparkSession) -> int:
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )


def _plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
