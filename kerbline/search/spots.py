"""Build search candidates and rank search results.

A *spot* is a space in one ``status`` with its label and coordinates. ``copies`` is the number of result
rows it represents: a full-history search returns a space once per event with that status, and
pre-aggregating those events keeps them out of downstream joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.defaults import DEFAULT_LIMIT, DEFAULT_RADIUS_METERS, DEFAULT_STATUS
from kerbline.operators.ranking import rank_top_n_per_group
from kerbline.sources.scratch import materialize


def history_spots(history: DataFrame, inventory: DataFrame) -> DataFrame:
    """Aggregate the history to one spot per space and status, with its ``last_seen`` timestamp."""
    counts = history.groupBy("spaceid", F.col("occupancystate").alias("status")).agg(
        F.count("*").alias("copies"), F.max("event_timestamp").alias("last_seen")
    )
    return materialize(counts.join(inventory, "spaceid", "left"))


def current_spots(state: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one spot per space with its current status."""
    spots = state.select(
        "spaceid", F.col("occupancystate").alias("status"), F.lit(1).alias("copies")
    )
    return materialize(spots.join(inventory, "spaceid", "left"))


def with_default_arguments(requests: DataFrame) -> DataFrame:
    """Fill null request arguments with their defaults."""
    defaults = {
        "status": DEFAULT_STATUS,
        "max_results": DEFAULT_LIMIT,
        "radius_meters": DEFAULT_RADIUS_METERS,
    }
    return requests.fillna(
        {name: value for name, value in defaults.items() if name in requests.columns}
    )


def get_max_limit(searches: DataFrame) -> int:
    """Return the largest ``max_results`` (at least 1). Groups can be pruned to this size before a shuffle."""
    return max(searches.agg(F.max("max_results")).first()[0] or 0, 1)


def rank_spots(
    candidates: DataFrame,
    search_keys: Sequence[str],
    order: Sequence[Column],
    max_limit: int,
) -> DataFrame:
    """Return the top ``max_results`` rows per search, ranked from 1, exploding each spot into one row per copy."""
    top_spots = rank_top_n_per_group(candidates, search_keys, order, max_limit).where(
        F.col("rank") <= F.col("max_results")
    )
    cumulative_window = (
        Window.partitionBy(*search_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_copies = F.sum("copies").over(cumulative_window)
    first_rank = F.col("_through") - F.col("copies") + 1
    last_rank = F.least("_through", "max_results")
    return (
        top_spots.withColumn("_through", cumulative_copies)
        .where(first_rank <= last_rank)
        .withColumn(
            "rank", F.explode(F.sequence(first_rank.cast("int"), last_rank.cast("int")))
        )
        .drop("_through", "copies")
    )
