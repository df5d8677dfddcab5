"""Tests for the spatial operators against brute-force references, covering poles, the antimeridian and dense clusters."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from kerbline.operators.walks import shortest_walks
from tests.comparison import great_circle_meters, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

INVALID_POINTS = [(None, 1.0), (91.0, 0.0), (0.0, 180.5)]


def generate_points(seed: int, per_site: int = 12) -> list[tuple[float, float]]:
    """Generate distinct points downtown (including a dense cluster) and near (0, 0), the North Pole and the antimeridian."""
    rng = Random(seed)

    def jitter_point(lat: float, lon: float, spread: float) -> tuple[float, float]:
        return (
            lat + rng.uniform(-spread, spread),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )

    sites = (
        [(34.05, -118.251, 0.004)] * 4
        + [(34.05, -118.251, 0.0002)] * 3
        + [(0, 0, 0.001), (12.5, 180, 0.001)]
    )
    polar_points = [
        (90 - rng.uniform(0, 0.001), rng.uniform(-180, 180)) for _ in range(per_site)
    ]
    return [
        jitter_point(*site) for site in sites for _ in range(per_site)
    ] + polar_points


def pairwise_distances(points: list[tuple[float, float]]) -> np.ndarray:
    return np.array([[great_circle_meters(a, b) for b in points] for a in points])


def reference_shortest_walks(distances: np.ndarray) -> np.ndarray:
    """Compute all-pairs shortest path lengths with Floyd-Warshall, using edges of at most 100 metres."""
    path_lengths = np.where(distances <= 100, distances, np.inf)
    for via in range(len(path_lengths)):
        path_lengths = np.minimum(
            path_lengths, path_lengths[:, [via]] + path_lengths[[via], :]
        )
    return path_lengths


def make_targets_df(spark, points):
    rows = [(*point, target_id) for target_id, point in enumerate(points)]
    return spark.createDataFrame(rows, "latitude DOUBLE, longitude DOUBLE, target INT")


@pytest.mark.parametrize("tile_points", [2_000, 25])
def test_shortest_walks_match_reference_regardless_of_tile_size(spark, tile_points):
    points = sorted(
        generate_points(7) + [(34.054 + step * 0.0007, -118.251) for step in range(12)]
    )
    goals = range(0, len(points), 17)
    rows = [(*point, str(i) if i in goals else None) for i, point in enumerate(points)]
    walks_df = shortest_walks(
        spark.createDataFrame(rows, "lat DOUBLE, lon DOUBLE, goal STRING"),
        100,
        tile_points,
    )

    path_lengths = reference_shortest_walks(pairwise_distances(points))
    reachable = collect_rows(walks_df, "lat", "lon", "walk_meters", "goal")
    assert [(lat, lon) for lat, lon, *_ in reachable] == [
        p for p, row in zip(points, path_lengths) if row[goals].min() < np.inf
    ]
    for lat, lon, meters, goal in reachable:
        row = path_lengths[points.index((lat, lon))]
        assert (
            meters
            == pytest.approx(row[goals].min(), abs=1e-6)
            == pytest.approx(row[int(goal)], abs=1e-6)
        )
