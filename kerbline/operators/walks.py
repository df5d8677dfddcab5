"""Multi-source shortest paths from every point to its nearest goal, with a maximum edge length.

Points are partitioned into overlapping tiles with a bounded point count. Each tile runs Dijkstra's
algorithm locally, improved distances are propagated to tiles that share those points, and updated
tiles run again. A path takes one iteration per tile boundary it crosses rather than one per edge, and
the edge list is never materialized.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import EARTH_RADIUS_METERS
from kerbline.operators import grid
from kerbline.operators.grid import POINT
from kerbline.operators.ranking import first_per_key
from kerbline.operators.skew import join_dimension, get_shuffle_partitions
from kerbline.sources.scratch import materialize

_TILE_DOUBLINGS = 2
_TILE_LEVELS = 6
_TILE_GROUP_KEYS = ["_tile", "_level", "_part_a", "_part_b"]


def shortest_walks(
    points_df: DataFrame, step_meters: float, max_tile_points: int = 2_000
) -> DataFrame:
    """Compute the shortest path to a non-null goal for distinct, valid points (``lat``, ``lon``, ``goal``).

    Returns ``lat``, ``lon``, ``walk_meters`` and the nearest ``goal``. Points with no reachable goal are omitted.
    """
    initial_distance = F.when(F.col("goal").isNotNull(), 0.0).otherwise(float("inf"))
    tiled_df = _assign_tiles(
        points_df.select(*POINT, "goal"), step_meters, max_tile_points
    )
    initial_df = materialize(
        tiled_df.withColumns(
            {"walk_meters": initial_distance, "_fresh": F.col("goal").isNotNull()}
        )
    )

    # Each iteration materializes only the improved distances and shuffles only the tiles that received an update.
    state_df = updates_df = initial_df
    while not updates_df.where("_fresh").isEmpty():
        active_tiles_df = updates_df.where("_fresh").select(_TILE_GROUP_KEYS).distinct()
        improved_df = _relax_within_tiles(
            state_df.join(active_tiles_df, _TILE_GROUP_KEYS, "left_semi"), step_meters
        )
        updates_df = materialize(
            _propagate_across_tiles(
                improved_df, initial_df.select(*POINT, *_TILE_GROUP_KEYS)
            )
        )
        state_df = state_df.withColumn("_fresh", F.lit(False)).unionByName(updates_df)
    return first_per_key(
        state_df.where(F.col("goal").isNotNull()), POINT, "walk_meters", "goal"
    )


def _propagate_across_tiles(
    improved_df: DataFrame, membership_df: DataFrame
) -> DataFrame:
    """Propagate each point's best new distance to its replicas, setting ``_fresh`` in all but the source tile."""
    candidates_df = improved_df.withColumn("_finder", F.struct(*_TILE_GROUP_KEYS))
    best_df = materialize(
        first_per_key(candidates_df, POINT, "walk_meters", "goal", "_finder")
    )
    return (
        membership_df.join(best_df, POINT)
        .withColumn("_fresh", F.col("_finder") != F.struct(*_TILE_GROUP_KEYS))
        .drop("_finder")
    )


def _assign_tiles(
    points_df: DataFrame, step_meters: float, max_tile_points: int
) -> DataFrame:
    """Replicate points into size-bounded groups so that both endpoints of any edge share a group.

    A tile includes all points within ``step_meters`` of it and uses the coarsest level that fits ``max_tile_points``.
    A tile still oversized at the finest level is hashed into buckets, and each pair of buckets forms a group.
    """
    level = F.col("_level")
    cell_size = max(4 * step_meters, grid.MIN_CELL_METERS) * F.pow(
        F.lit(2**_TILE_DOUBLINGS), level
    )
    per_level_df = grid.with_position(points_df, *POINT).withColumn(
        "_level", F.explode(F.lit(list(range(_TILE_LEVELS))))
    )
    membership_df = grid.with_cells_in_reach(
        per_level_df, step_meters, cell_size, "_tile"
    ).drop(*grid.AXES)

    tile_counts_df = materialize(membership_df.groupBy("_tile", "_level").count())
    is_oversized = F.col("count") > max_tile_points
    split_parents_df = tile_counts_df.where(is_oversized).select(
        F.col("_tile").alias("_parent"), (level - 1).alias("_level")
    )
    parent_tile = grid.coarser_cell(F.col("_tile"), _TILE_DOUBLINGS)
    candidates_df = tile_counts_df.where(~is_oversized | (level == 0)).withColumn(
        "_parent", parent_tile
    )
    child_tiles_df = candidates_df.join(
        split_parents_df, ["_parent", "_level"], "left_semi"
    )
    leaf_tiles_df = candidates_df.where(level == _TILE_LEVELS - 1).unionByName(
        child_tiles_df
    )
    leaf_tiles_df = leaf_tiles_df.select(
        "_tile", "_level", F.ceil(F.col("count") / max_tile_points).alias("_parts")
    )

    bucket = F.pmod(F.xxhash64(*POINT), "_parts")
    paired_bucket = F.col("_other")
    return (
        join_dimension(membership_df, leaf_tiles_df, ["_tile", "_level"], "inner")
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumns(
            {
                "_part_a": F.least(bucket, paired_bucket),
                "_part_b": F.greatest(bucket, paired_bucket),
            }
        )
        .drop("_parts", "_other")
    )


def _relax_within_tiles(state_df: DataFrame, step_meters: float) -> DataFrame:
    """Run Dijkstra's algorithm from each tile's ``_fresh`` points and return the rows whose distance improved.

    The neighbour search is limited to a latitude band around each point.
    """
    band_degrees = np.degrees((step_meters + grid.SLACK_METERS) / EARTH_RADIUS_METERS)

    # A nested function is serialized with the task, so executors do not need this library installed.
    def run_dijkstra(tile_pdf: pd.DataFrame) -> pd.DataFrame:
        tile_pdf = tile_pdf.sort_values([*POINT, "walk_meters"]).drop_duplicates(
            POINT, ignore_index=True
        )
        lat = tile_pdf["lat"].to_numpy()
        lon = tile_pdf["lon"].to_numpy()
        dist = tile_pdf["walk_meters"].to_numpy(copy=True)
        goal = tile_pdf["goal"].to_numpy(copy=True)
        cos_lat = np.cos(np.radians(lat))
        band_start = np.searchsorted(lat, lat - band_degrees)
        band_end = np.searchsorted(lat, lat + band_degrees, side="right")

        frontier = np.where(tile_pdf["_fresh"], dist, np.inf)
        while frontier[node := frontier.argmin()] < np.inf:
            frontier[node] = np.inf
            band = slice(band_start[node], band_end[node])
            sin_half_dlat = np.sin(np.radians(lat[band] - lat[node]) / 2)
            sin_half_dlon = np.sin(np.radians(lon[band] - lon[node]) / 2)
            haversine = (
                sin_half_dlat**2 + cos_lat[node] * cos_lat[band] * sin_half_dlon**2
            )
            edge_meters = (
                2 * EARTH_RADIUS_METERS * np.arcsin(np.minimum(np.sqrt(haversine), 1.0))
            )
            is_shorter = (edge_meters <= step_meters) & (
                dist[node] + edge_meters < dist[band]
            )
            dist[band][is_shorter] = frontier[band][is_shorter] = (
                dist[node] + edge_meters[is_shorter]
            )
            goal[band][is_shorter] = goal[node]
        return tile_pdf.assign(walk_meters=dist, goal=goal)[
            dist < tile_pdf["walk_meters"]
        ]

    return (
        state_df.repartition(get_shuffle_partitions(state_df), *_TILE_GROUP_KEYS)
        .groupBy(*_TILE_GROUP_KEYS)
        .applyInPandas(run_dijkstra, state_df.schema)
    )
