"""Find a column's most frequent values in a single pass, without shuffling its rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of intermediate groups for merging per-task sketches, so that no single task receives them all.
_MERGE_GROUPS = 512

# Number of values a sketch tracks per requested item.
_TRACKED_PER_ITEM = 10


def find_frequent_items(dfs: Sequence[DataFrame], k: int) -> DataFrame:
    """Find the ``k`` most frequent values in each single-column DataFrame. Values must not be null.

    Returns the input's index as ``frame``, the ``item``, its ``count`` and the input's row count as ``total``.
    The error in each count is less than ``total / (2 * k)``.
    """
    tagged_dfs = [
        df.toDF("item").withColumn("frame", F.lit(index))
        for index, df in enumerate(dfs)
    ]
    max_tracked = _TRACKED_PER_ITEM * k
    sketch = F.expr(f"approx_top_k_accumulate(item, {max_tracked})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("frame", F.spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        .groupBy("frame")
        .agg(top_k.alias("top"), F.sum("total").alias("total"))
        .select("frame", F.inline("top"), "total")
    )
