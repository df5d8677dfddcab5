"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.skew import join_dimension
from kerbline.sources.scratch import materialize


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute the median of each value column per group, averaging the two middle values for even counts.

    Spark's ``median`` holds all distinct values of a group in one task. For groups of more than
    ``accuracy`` rows, a quantile sketch first finds bounds around the median, and values are clamped
    to those bounds. This preserves the median while greatly reducing the number of distinct values.
    Keys must not be null. ``df`` is scanned more than once.
    """
    df = df.select(*keys, *value_cols)
    large_groups = materialize(
        df.groupBy(*keys).count().where(F.col("count") > accuracy).select(*keys)
    )
    if not large_groups.isEmpty():
        quantiles = [0.5 - 2 / accuracy, 0.5 + 2 / accuracy]
        sketches = [
            F.percentile_approx(name, quantiles, accuracy).alias(f"_{name}")
            for name in value_cols
        ]
        bounds = materialize(
            join_dimension(df, large_groups, keys, "left_semi")
            .groupBy(*keys)
            .agg(*sketches)
        )
        df = join_dimension(df, bounds, keys).withColumns(
            {name: _clamp_to_bounds(name) for name in value_cols}
        )
    return df.groupBy(*keys).agg(*[F.median(name).alias(name) for name in value_cols])


def _clamp_to_bounds(name: str) -> Column:
    value = F.col(name)
    low = F.col(f"_{name}")[0]
    high = F.col(f"_{name}")[1]
    return F.when(value < low, low).when(value > high, high).otherwise(value)
