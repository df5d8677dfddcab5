"""Two-pass global prefix sums: compute positions per partition, then add the totals of the preceding partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.support.storing import materialize

# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def add_partition_offsets(
    materialized_df: DataFrame, position_col: str, row_size: Column
) -> DataFrame:
    """Make ``position_col`` global by adding the sum of ``row_size`` over all rows with a lower ``part``.

    Only one total per partition is sorted and broadcast. ``materialized_df`` is read twice, so it must be
    backed by a written table. The output column ``total`` is the sum of ``row_size`` over all rows.
    """
    window = Window.partitionBy(F.col("part").isNull()).orderBy("part")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_df = materialized_df.groupBy("part").agg(F.sum(row_size).alias("own"))
    offsets_df = totals_df.select(
        "part",
        F.sum("own").over(preceding_window).alias("base"),
        F.sum("own").over(full_window).alias("total"),
    )
    global_position = F.col(position_col) + F.coalesce("base", F.lit(0))
    return (
        materialized_df.join(F.broadcast(offsets_df), "part")
        .withColumn(position_col, global_position)
        .drop("part", "base")
    )


def with_global_rank(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` by the ``order`` columns, and the ``total`` row count."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local_rank = F.monotonically_increasing_id() % (1 << _ROW_BITS)
    return add_partition_offsets(
        materialize(
            sorted_df.withColumns({"part": F.spark_partition_id(), "rank": local_rank})
        ),
        "rank",
        F.lit(1),
    )


def running_totals(df: DataFrame, order: Sequence[str], size_col: str) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``size_col`` by the ``order`` columns, and its grand ``total``."""
    preceding_window = (
        Window.partitionBy("part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partitioned_df = df.repartitionByRange(*order).withColumn(
        "part", F.spark_partition_id()
    )
    local_sums_df = partitioned_df.withColumn(
        "before", F.coalesce(F.sum(size_col).over(preceding_window), F.lit(0))
    )
    return add_partition_offsets(materialize(local_sums_df), "before", F.col(size_col))
