"""Hot-key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.frequent import find_frequent_items
from kerbline.operators.sizes import (
    fits_broadcast,
    is_small,
    estimate_scan_passes,
    estimate_sort_tasks,
)

# The sketch's upper limit, and enough to detect keys that fill half a partition with 50,000 shuffle partitions.
MAX_HOT_KEYS = 100_000

_SALT, _TASK = "_salt", "_task"


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Distribute distinct rows across all partitions, ahead of a step that is expensive relative to its input size."""
    return df.repartition(get_shuffle_partitions(df), F.xxhash64(*df.columns))


def subdivide_scan_splits(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Divide large input splits among several tasks, so that each sorts fewer rows for the next shuffle.

    Use this for DataFrames evaluated later, outside ``short_scans``. The rows are unchanged, but ``df`` is
    scanned once per hash bucket.
    """
    if (num_passes := estimate_scan_passes(df)) == 1:
        return df
    bucket = F.pmod(F.xxhash64(*columns), num_passes)
    return reduce(
        DataFrame.unionByName,
        [df.where(bucket == index) for index in range(num_passes)],
    )


def build_hot_key_predicates(
    dfs: Sequence[DataFrame], keys: Sequence[str]
) -> list[Column]:
    """Build a predicate per DataFrame that matches keys filling at least half a shuffle partition.

    A single scan of the key columns builds a fixed-size frequent-items sketch, and at most
    ``MAX_HOT_KEYS`` hashes per DataFrame are collected. Callers only use the predicates to route rows,
    so a misclassified key affects performance but never correctness.
    """
    max_keys = min(2 * get_shuffle_partitions(dfs[0]), MAX_HOT_KEYS)
    key_hash = F.xxhash64(*keys)
    frequent_keys = find_frequent_items([df.select(key_hash) for df in dfs], max_keys)
    hot_keys = frequent_keys.where(
        F.col("count") >= F.col("total") / max_keys
    ).collect()
    hashes_per_df = [
        [row["item"] for row in hot_keys if row["frame"] == index]
        for index in range(len(dfs))
    ]
    return [
        key_hash.isin(hashes) if hashes else F.lit(False) for hashes in hashes_per_df
    ]


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching keys that are too frequent in ``df`` for a single task."""
    return F.lit(False) if is_small(df) else build_hot_key_predicates([df], keys)[0]


def repartition_for_write(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition for a write partitioned by ``keys``, salting hot keys and sending each other key to one partition."""
    num_partitions = get_shuffle_partitions(df)
    return df.repartition(
        num_partitions,
        *keys,
        _row_salt(F.when(is_hot_key(df, keys), num_partitions).otherwise(1), df),
    )


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key, scaling the partition count with input size to keep memory per task constant."""
    num_tasks = estimate_sort_tasks(df)
    return df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], hot: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-hot rows, repartitioned by key, and hot rows, which are not shuffled."""
    return repartition_by_key(df.where(~hot), keys), df.where(hot)


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    hot: Column,
    agg_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run a chain of aggregations that each group by a superset of ``keys``.

    Non-hot keys need a single shuffle for the whole chain. Hot keys are shuffled once per step,
    using that step's finer grouping and partial aggregation.
    """
    non_hot_df, hot_df = split_hot_keys(df, keys, hot)
    return agg_fn(non_hot_df).unionByName(agg_fn(hot_df))


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: Column | None = None,
    sized: bool = False,
) -> DataFrame:
    """Equi-join a possibly skewed fact table to a dimension with few rows per key.

    A dimension within Spark's broadcast threshold is left to the optimizer. Otherwise, fact rows with
    hot keys are salted across all partitions and only those keys' dimension rows are replicated.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``hot`` to skip the hot-key
    detection scan of ``facts``. If ``sized`` is set, the task count scales with the size of ``facts``.
    """
    if fits_broadcast(dimension) or is_small(facts):
        return facts.join(dimension, list(keys), how)
    hot = is_hot_key(facts, keys) if hot is None else hot
    num_buckets = F.when(hot, get_shuffle_partitions(facts)).otherwise(1)
    salted_facts = facts.withColumn(_SALT, _row_salt(num_buckets, facts))
    replicated_dim = dimension.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    if sized and (num_tasks := estimate_sort_tasks(facts)):
        salted_facts, replicated_dim = (
            df.repartition(num_tasks, *keys, _SALT)
            for df in (salted_facts, replicated_dim)
        )
    return salted_facts.join(replicated_dim, [*keys, _SALT], how).drop(_SALT)


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join that handles key skew on either or both sides.

    A key is salted into buckets on each side where it is hot, and each pair of buckets is joined once.
    The cost depends on output size rather than input size, so even for small inputs the join detects
    hot keys, uses all shuffle partitions and broadcasts neither side.
    """
    num_partitions, (hot_left, hot_right) = get_shuffle_partitions(
        left
    ), build_hot_key_predicates([left, right], keys)
    left_buckets, right_buckets = (
        F.when(hot_left & hot_right, 2 * math.isqrt(num_partitions))
        .when(hot, num_partitions)
        .otherwise(1)
        for hot in (hot_left, hot_right)
    )
    # The salts form a grid with one row per left bucket and one column per right bucket.
    row_start = _row_salt(left_buckets, left) * right_buckets
    max_salt = left_buckets * right_buckets - 1
    left_salts = F.sequence(row_start, row_start + right_buckets - 1)
    right_salts = F.sequence(_row_salt(right_buckets, right), max_salt, right_buckets)

    def apply_salts(df: DataFrame, salts: Column) -> DataFrame:
        """Replicate rows per salt into consecutive partitions. Hashing the salts would leave a third of them empty."""
        partition_id = F.pmod(
            F.pmod(F.xxhash64(*keys), num_partitions) + F.col(_SALT), num_partitions
        ).cast("int")
        return (
            df.withColumn(_SALT, F.explode(salts))
            .withColumn(_TASK, partition_id)
            .repartitionById(num_partitions, _TASK)
        )

    return (
        apply_salts(left, left_salts)
        .join(apply_salts(right, right_salts).hint("merge"), [*keys, _SALT, _TASK])
        .drop(_SALT, _TASK)
    )


def _row_salt(num_buckets: Column, df: DataFrame) -> Column:
    """Derive a deterministic salt from the row hash, so task retries send each row to the same partition."""
    return F.when(
        num_buckets > 1, F.pmod(F.xxhash64(*df.columns), num_buckets).cast("int")
    ).otherwise(0)
