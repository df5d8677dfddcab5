"""Hilbert curve sharding, which enables data skipping for filters on any of several columns.

Rows that are close on the curve are close in every dimension, so a contiguous range has a compact bounding box
and Parquet's per-file min/max statistics become selective. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.support.prefix_sums import with_global_rank, running_totals

_ADDED_COLUMNS = ("curve_index", "shard", "slot")


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tiebreak: Sequence[str] = ("doc_id",),
    bits: int = 6,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (0 to ``n_shards - 1``) and ``slot`` (the zero-based row number in the shard).

    Each of the ``dimensions``, of any orderable type, is quantised into ``2 ** bits`` buckets by its exact
    quantiles. Rows are sorted by curve index and then by ``tiebreak``, and split into shards whose row counts
    differ by at most one. A skewed bucket is therefore spread over as many tasks and shards as it needs.

    Nulls sort first in each dimension. Duplicate rows get adjacent slots. With fewer rows than shards,
    some shards stay empty, and empty input gives empty output. Other columns pass through, except that
    any with the same name as an added column is replaced.
    """
    if not 0 < bits * len(dimensions) < 64 or n_shards < 1:
        raise ValueError("a curve index has 1 to 63 bits, and there must be a shard")
    axes = [f"axis{position}" for position in range(len(dimensions))]
    tiebreak_columns = [f"tie{position}" for position in range(len(tiebreak))]
    projected = df.select(F.struct("*"), *dimensions, *tiebreak).toDF(
        "row", *axes, *tiebreak_columns
    )
    bucketed = projected.withColumns(
        _quantile_buckets(projected.select(axes), 1 << bits)
    )
    ranked = with_global_rank(
        with_hilbert_index(bucketed, axes, bits), ["curve_index", *tiebreak_columns]
    )
    ranked = ranked.withColumn("shard", F.expr(f"rank * {n_shards} div total"))
    slot = F.col("rank") - F.expr(f"(shard * total + {n_shards - 1}) div {n_shards}")
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    return ranked.select(
        *passthrough_columns,
        "curve_index",
        F.col("shard").cast("int"),
        slot.alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet in curve order, partitioned by shard."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for data skipping: ``n_rows`` and the ``min`` and ``max`` of each dimension."""
    bounds = [
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def with_hilbert_index(points: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the integer coordinates ``axes``, of ``bits`` bits each, with the point's ``curve_index``.

    Uses Skilling's transform ("Programming the Hilbert curve", 2004). Each step is a separate projection,
    so the query plan grows linearly with the number of steps rather than exponentially.
    """
    # Wrap the coordinates in a generator. If they are constant, the optimizer otherwise collapses all steps into one expression.
    points = points.select(
        *points.drop(*axes).columns, F.inline(F.array(F.struct(*axes)))
    )
    first_axis = F.col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # If this axis's bit is set, invert the low bits of the first axis; otherwise swap the low bits of the two.
            is_bit_set = F.col(axis).bitwiseAND(1 << level) != 0
            swap_mask = first_axis.bitwiseXOR(F.col(axis)).bitwiseAND(low_mask)
            axis_update = {
                axis: F.col(axis).bitwiseXOR(F.when(is_bit_set, 0).otherwise(swap_mask))
            }
            points = points.withColumns(
                axis_update
                | {
                    axes[0]: first_axis.bitwiseXOR(
                        F.when(is_bit_set, low_mask).otherwise(swap_mask)
                    )
                }
            )
    interleaved = [
        F.shiftleft(
            F.getbit(axis, F.lit(level)).cast("long"), level * len(axes) + bit_offset
        )
        for level in range(bits)
        for bit_offset, axis in enumerate(reversed(axes))
    ]
    # The interleaved bits are the Gray code of the index.
    shifts = [F.shiftright("curve_index", shift) for shift in range(len(interleaved))]
    points = points.withColumn(
        "curve_index", reduce(lambda a, b: a.bitwiseOR(b), interleaved)
    )
    return points.withColumn(
        "curve_index", reduce(lambda a, b: a.bitwiseXOR(b), shifts)
    ).drop(*axes)


def _quantile_buckets(df: DataFrame, n_buckets: int) -> dict[str, Column]:
    """Return an expression per column that maps each value to the quantile bucket containing its middle rank.

    All columns are counted in one pass, and only the minimum value of each bucket is collected.
    """
    axes = df.columns
    axis_index = F.coalesce(
        *[F.when(F.grouping(axis) == 0, position) for position, axis in enumerate(axes)]
    )
    counts = df.groupingSets([[axis] for axis in axes], *axes).agg(
        axis_index.alias("of"), F.count("*").alias("n")
    )
    rows_per_axis = f"(total div {len(axes)})"
    bucket = F.expr(
        f"(before % {rows_per_axis} + n div 2) * {n_buckets} div {rows_per_axis}"
    ).alias("cell")
    min_aggs = [F.min(axis).alias(axis) for axis in axes]
    boundaries = (
        running_totals(counts, ["of", *axes], "n")
        .groupBy(bucket)
        .agg(*min_aggs)
        .collect()
    )
    boundaries.sort(key=lambda row: row["cell"])
    return {
        axis: _find_bucket(
            F.col(axis),
            [
                (None, 0),
                *(
                    (row[axis], row["cell"])
                    for row in boundaries
                    if row[axis] is not None
                ),
            ],
        )
        for axis in axes
    }


def _find_bucket(value: Column, boundaries: list[tuple[object, int]]) -> Column:
    """Binary-search for the last bucket whose lower bound is at most ``value``. Nulls map to the first bucket."""
    if len(boundaries) == 1:
        return F.lit(boundaries[0][1])
    middle = len(boundaries) // 2
    return F.when(
        value >= boundaries[middle][0], _find_bucket(value, boundaries[middle:])
    ).otherwise(_find_bucket(value, boundaries[:middle]))
