"""Search for the nearest spots within an inclusive radius of a point or an address."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.defaults import (
    CITY_SUFFIX,
    DEFAULT_LIMIT,
    DEFAULT_RADIUS_METERS,
    DEFAULT_STATUS,
    UNKNOWN_LABEL,
)
from kerbline.functions.columns import asc_nulls_last
from kerbline.functions.geo import EARTH_RADIUS_METERS, distance_meters
from kerbline.functions.text import text_or
from kerbline.operators.grid import SLACK_METERS
from kerbline.operators.proximity import ORIGIN, TARGET, nearest_candidates, radius_join
from kerbline.operators.ranking import rank_top_n_per_group, rank_top_n
from kerbline.operators.skew import join_dimension, salted_join
from kerbline.search.geocoding import geocode, geocode_address
from kerbline.search.spots import get_max_limit, rank_spots, with_default_arguments
from kerbline.sources.scratch import materialize

# Requests with equal AREA_KEYS share candidates; requests with equal SEARCH_KEYS share results.
AREA_KEYS = [*ORIGIN, "status", "radius_meters"]
SEARCH_KEYS = [*AREA_KEYS, "max_results"]


def is_within_radius(lat: float, lon: float, radius_meters: float) -> Column:
    """Check whether a row's point is within the radius. The latitude range filter enables Parquet data skipping."""
    lat_delta = math.degrees((radius_meters + SLACK_METERS) / EARTH_RADIUS_METERS)
    return F.col("latitude").between(lat - lat_delta, lat + lat_delta) & (
        _distance_from(lat, lon) <= radius_meters
    )


def search_near_point(
    enriched: DataFrame,
    lat: float,
    lon: float,
    status: str = DEFAULT_STATUS,
    limit: int = DEFAULT_LIMIT,
    radius_meters: float = DEFAULT_RADIUS_METERS,
) -> DataFrame:
    """Return the nearest rows with the given status from the enriched history or enriched current state."""
    matches = enriched.where(
        (F.col("occupancystate") == status) & is_within_radius(lat, lon, radius_meters)
    )
    with_distance = matches.withColumns(
        {"distance_meters": _distance_from(lat, lon), "status": F.col("occupancystate")}
    )
    ranked = rank_top_n(
        with_distance,
        asc_nulls_last("distance_meters", "spaceid", "event_timestamp"),
        limit,
    )
    return ranked.select(*_result_columns(), "event_timestamp")


def search_near_address(
    enriched: DataFrame,
    gazetteer: DataFrame,
    address: str,
    status: str = DEFAULT_STATUS,
    limit: int = DEFAULT_LIMIT,
    radius_meters: float = DEFAULT_RADIUS_METERS,
) -> DataFrame:
    """Geocode an address and run :func:`search_near_point`. Raises ``LookupError`` if the address is unknown."""
    lat, lon = geocode_address(gazetteer, address)
    return search_near_point(enriched, lat, lon, status, limit, radius_meters).drop(
        "event_timestamp"
    )


def resolve_requests(
    requests: DataFrame, places: DataFrame, suffix: str = CITY_SUFFIX
) -> DataFrame:
    """Geocode a table of address requests and fill in their default arguments."""
    return materialize(
        geocode(with_default_arguments(requests), places, suffix).drop("address")
    )


def answer_requests(resolved: DataFrame, spots: DataFrame) -> DataFrame:
    """Return the ranked nearest spots for each request. Unresolved requests get rank 0 and their ``error``."""
    results = join_dimension(
        resolved.select("request_id", *SEARCH_KEYS),
        _rank_nearest_spots(resolved, spots),
        SEARCH_KEYS,
        "inner",
    )
    errors = resolved.where(F.col("error").isNotNull()).select(
        "request_id", F.lit(0).alias("rank"), "error"
    )
    return results.select("request_id", *_result_columns()).unionByName(
        errors, allowMissingColumns=True
    )


def find_spots_within_radius(resolved: DataFrame, spots: DataFrame) -> DataFrame:
    """Join each request to all spots within its radius that match its status. Distances are not rounded."""
    requests = resolved.where(F.col("error").isNull()).select("request_id", *AREA_KEYS)
    targets = spots.select("spaceid", "status", *TARGET)
    pairs = radius_join(
        requests.select(*AREA_KEYS).distinct(), targets, "radius_meters", on=["status"]
    )
    pairs = materialize(pairs.select(*AREA_KEYS, "spaceid", "distance_meters"))
    return salted_join(requests, pairs, AREA_KEYS).select(
        "request_id", "spaceid", "distance_meters"
    )


def audit_stale_answers(resolved: DataFrame, history_spots: DataFrame) -> DataFrame:
    """Count result rows, distinct spaces and spaces no longer in the requested status for each answered request."""
    latest_timestamp = F.max("last_seen").over(Window.partitionBy("spaceid"))
    spots = history_spots.withColumn(
        "is_stale", ~F.col("last_seen").eqNullSafe(latest_timestamp)
    )
    space_counts = (
        _rank_nearest_spots(resolved, spots)
        .groupBy(*SEARCH_KEYS, "spaceid", "is_stale")
        .count()
    )
    search_stats = space_counts.groupBy(*SEARCH_KEYS).agg(
        F.sum("count").alias("results"),
        F.count("*").alias("distinct_spaces"),
        F.count_if("is_stale").alias("stale_spaces"),
    )
    return join_dimension(
        resolved.select("request_id", *SEARCH_KEYS), search_stats, SEARCH_KEYS, "inner"
    ).drop(*SEARCH_KEYS)


def find_candidate_spots(
    requests: DataFrame, spots: DataFrame, num_nearest: Column, max_limit: int
) -> DataFrame:
    """Join each distinct search to candidates matching its radius and status, including its ``num_nearest`` closest.

    No search needs more than ``max_limit`` spots, so only that many lowest IDs are kept per point and status.
    """
    top_spots = rank_top_n_per_group(
        spots, [*TARGET, "status"], asc_nulls_last("spaceid"), max_limit
    ).drop("rank")
    return nearest_candidates(
        requests.select(*SEARCH_KEYS).distinct(),
        top_spots,
        F.col("radius_meters"),
        num_nearest,
        ["status"],
    )


def _rank_nearest_spots(resolved: DataFrame, spots: DataFrame) -> DataFrame:
    """Rank the nearest spots per distinct search, so that duplicate requests are computed only once."""
    valid_requests = resolved.where(
        F.col("error").isNull() & (F.col("max_results") > 0)
    )
    max_limit = get_max_limit(valid_requests)
    candidates = find_candidate_spots(
        valid_requests, spots, F.col("max_results"), max_limit
    )
    return rank_spots(
        candidates, SEARCH_KEYS, asc_nulls_last("distance_meters", "spaceid"), max_limit
    )


def _distance_from(lat: float, lon: float) -> Column:
    return distance_meters(F.lit(lat), F.lit(lon), *TARGET)


def _result_columns() -> list[Column]:
    return [
        F.col("rank"),
        F.col("spaceid"),
        text_or("blockface", UNKNOWN_LABEL).alias("address"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lng"),
        F.round("distance_meters", 1).alias("distance_meters"),
        F.col("status"),
    ]
