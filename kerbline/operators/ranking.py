"""Global and per-group top-N operators that always prune rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.columns import ColumnOrName, asc_nulls_last
from kerbline.operators.sizes import estimate_scan_tasks
from kerbline.operators.skew import get_shuffle_partitions

# Maximum number of rows sent to the final merge of a global top-N.
_MERGE_ROWS = 20_000_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: ColumnOrName
) -> DataFrame:
    """Return the first row per key by ascending ``order``, nulls last.

    The output contains only the keys and the order columns passed by name. Spark plans this as a
    window group limit, which keeps one row per key in each task before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*asc_nulls_last(*order))
    )
    order_cols = [name for name in order if isinstance(name, str)]
    return (
        df.withColumn("_position", row_number)
        .where(F.col("_position") == 1)
        .select(*keys, *order_cols)
    )


def take_ordered(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows. Each task applies the limit locally, with a two-level merge for many tasks."""
    limit = max(limit, 0)
    merge_partitions = max(_MERGE_ROWS // max(limit, 1), 1)
    if max(estimate_scan_tasks(df), get_shuffle_partitions(df)) > merge_partitions:
        index_in_partition = F.monotonically_increasing_id() % (1 << 33)
        df = (
            df.sortWithinPartitions(*order)
            .where(index_in_partition < limit)
            .repartition(merge_partitions)
        )
    return df.orderBy(*order).limit(limit)


def rank_top_n(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``rank``."""
    return take_ordered(df, order, limit).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order))
    )


def rank_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group with a 1-based ``rank``.

    For limits up to ``windowGroupLimitThreshold``, Spark prunes every group in each task before the shuffle.
    For larger limits, the groups are salted and each salt bucket is pruned first.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return input_df.withColumn("rank", rank).where(F.col("rank") <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df, *keys, F.pmod(F.xxhash64(*df.columns), get_shuffle_partitions(df))
        )
    return rank_and_limit(df, *keys)
