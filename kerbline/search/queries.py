"""Search queries over a :class:`~kerbline.dataset.Dataset`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.dataset import Dataset
from kerbline.defaults import (
    DEFAULT_LIMIT,
    DEFAULT_RADIUS_METERS,
    DEFAULT_STATUS,
    DEFAULT_STREET_LIST_LIMIT,
)
from kerbline.model.events import current_state
from kerbline.search import geocoding, near, replay, street
from kerbline.search.spots import current_spots, history_spots
from kerbline.search.sql_functions import register_search_functions
from kerbline.sources.scratch import materialize

MOST_SEARCHED_STREET = "Main"
MOST_SEARCHED_ADDRESS = "10 Orvanta Plaza"
CITY_CENTRE = (34.05, -118.251)

_SAMPLE_CALLS_SQL = """
SELECT 1 AS call_no, rank, spaceid, address, CAST(NULL AS DOUBLE) AS distance_meters FROM search_street()
UNION ALL SELECT 2, rank, spaceid, address, NULL FROM search_street(:street, 'OCCUPIED', 10)
UNION ALL SELECT 3, rank, NULL, blockface, NULL FROM list_streets(max_results => 5)
UNION ALL SELECT 4, rank, spaceid, address, distance_meters FROM search_near(:address)
UNION ALL SELECT 5, rank, spaceid, address, distance_meters
          FROM search_near(:address, status => 'OCCUPIED', max_results => 3, radius_meters => 250)
"""


def search_street(
    spark: SparkSession,
    folder: str,
    street_name: str = MOST_SEARCHED_STREET,
    status: str = DEFAULT_STATUS,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Search the full history for spots on a street with the given status."""
    enriched = Dataset(spark, folder).enriched(
        street.is_on_street(street_name) if street_name else None
    )
    return street.search_street(enriched, street_name, status, limit)


def list_streets(
    spark: SparkSession, folder: str, limit: int = DEFAULT_STREET_LIST_LIMIT
) -> DataFrame:
    """List the first ``limit`` street labels that have at least one event."""
    data = Dataset(spark, folder)
    reporting_spaces = data.table("sensor_events").select("spaceid").distinct()
    return street.list_streets(
        data.inventory().join(reporting_spaces, "spaceid"), limit
    )


def search_near_address(
    spark: SparkSession,
    folder: str,
    address: str = MOST_SEARCHED_ADDRESS,
    status: str = DEFAULT_STATUS,
    limit: int = DEFAULT_LIMIT,
    radius_meters: float = DEFAULT_RADIUS_METERS,
) -> DataFrame:
    """Search the full history for the spots with the given status nearest to an address."""
    data = Dataset(spark, folder)
    point = geocoding.geocode_address(data.table("gazetteer"), address)
    enriched = data.enriched(near.is_within_radius(*point, radius_meters))
    return near.search_near_point(enriched, *point, status, limit, radius_meters).drop(
        "event_timestamp"
    )


def nearest_vacant_to_point(
    spark: SparkSession,
    folder: str,
    point: tuple[float, float] = CITY_CENTRE,
    limit: int = DEFAULT_LIMIT,
    radius_meters: float = DEFAULT_RADIUS_METERS,
) -> DataFrame:
    """Find the currently vacant spaces nearest to a point."""
    data = Dataset(spark, folder)
    nearby_spaces = data.spaces_where(near.is_within_radius(*point, radius_meters))
    spaces = current_state(data.reports(of_spaces=nearby_spaces)).join(
        nearby_spaces, "spaceid"
    )
    return near.search_near_point(
        spaces, *point, limit=limit, radius_meters=radius_meters
    ).drop("status")


def call_searches_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Register the SQL search functions and run sample calls with default and explicit arguments."""
    data = Dataset(spark, folder)
    materialize(data.enriched()).createOrReplaceTempView("searched_occupancy")
    data.table("gazetteer").createOrReplaceTempView("searched_gazetteer")
    register_search_functions(spark, "searched_occupancy", "searched_gazetteer")
    return spark.sql(
        _SAMPLE_CALLS_SQL, args={"street": "o'", "address": MOST_SEARCHED_ADDRESS}
    )


def search_street_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results of every logged street search."""
    data = Dataset(spark, folder)
    return street.answer_street_requests(
        data.table("street_requests"), _load_history_spots(data)
    )


def export_search_results_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results of every logged street search as the JSON payload sent to the assistant."""
    data = Dataset(spark, folder)
    return street.build_street_results_json(
        data.table("street_requests"), _load_history_spots(data)
    )


def unknown_street_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find street search terms that match no street label."""
    data = Dataset(spark, folder)
    return street.find_unmatched_terms(data.table("street_requests"), data.inventory())


def geocode_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coordinates or a geocoding error for every address request."""
    data = Dataset(spark, folder)
    requests = data.table("address_requests").select("request_id", "address")
    return geocoding.geocode(requests, _places(data)).select(
        "request_id", "lat", "lon", "error"
    )


def ambiguous_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses whose geocoding candidates are so far apart that the selected one may be wrong."""
    return geocoding.find_ambiguous_places(Dataset(spark, folder).table("gazetteer"))


def suggest_address_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a known address for each request that failed to geocode."""
    data = Dataset(spark, folder)
    return geocoding.suggest_addresses(data.table("address_requests"), _places(data))


def search_near_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results of every logged address search against the full history."""
    data = Dataset(spark, folder)
    return near.answer_requests(
        _load_resolved_requests(data), _load_history_spots(data)
    )


def spaces_within_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Join each address request to all spaces within its radius that currently have the requested status."""
    data = Dataset(spark, folder)
    return near.find_spots_within_radius(
        _load_resolved_requests(data),
        current_spots(data.current_state(), data.inventory()),
    )


def stale_search_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often full-history searches return duplicate spaces or spaces with a stale status."""
    data = Dataset(spark, folder)
    return near.audit_stale_answers(
        _load_resolved_requests(data), _load_history_spots(data)
    )


def nearest_spaces_at_request_time(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every address search against the state as of its request time."""
    data = Dataset(spark, folder)
    return replay.nearest_at_request_time(
        _load_resolved_requests(data), data.table("sensor_events"), data.inventory()
    )


def unmet_demand_by_address(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per address, the parking searches made while no space within the radius was vacant."""
    data = Dataset(spark, folder)
    return replay.compute_unmet_demand(
        _load_resolved_requests(data), data.table("sensor_events"), data.inventory()
    )


def _places(data: Dataset) -> DataFrame:
    return geocoding.select_best_candidates(data.table("gazetteer"))


def _load_resolved_requests(data: Dataset) -> DataFrame:
    return near.resolve_requests(data.table("address_requests"), _places(data))


def _load_history_spots(data: Dataset) -> DataFrame:
    return history_spots(data.history(), data.inventory())
