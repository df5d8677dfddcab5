"""SQL table functions for parking search, with typed arguments and default values.

For example ``SELECT * FROM search_near('10 Orvanta Plaza', max_results => 3)``. Arguments are passed as values,
never as SQL text, so a quote in a street name cannot cause a syntax error or SQL injection.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from kerbline.defaults import (
    CITY_SUFFIX,
    DEFAULT_LIMIT,
    DEFAULT_RADIUS_METERS,
    DEFAULT_STATUS,
    DEFAULT_STREET_LIST_LIMIT,
    UNKNOWN_ADDRESS,
    UNKNOWN_LABEL,
    UNKNOWN_LOCATION,
)
from kerbline.functions.geo import EARTH_RADIUS_METERS
from kerbline.functions.text import contains_pattern_sql, sql_literal
from kerbline.search.geocoding import select_best_candidates, get_local_places

_PLACES_VIEW = "search_near_places"

# Up to this limit, Spark optimises a filter on a global rank into a per-task top-N heap.
_HEAP_LIMIT = 1_000
_SALT_BUCKETS = 1_024


def _build_ranking_sql(source_sql: str, *order: str) -> str:
    """Build SQL for the top ``max_results`` rows by ``rank``, since ``LIMIT`` cannot take a function argument.

    For large limits, rows are first pruned within salted partitions to avoid sorting them all in one task.
    """
    order_by = ", ".join(f"{name} NULLS LAST" for name in order)
    salt = f"pmod(xxhash64({', '.join(order)}), {_SALT_BUCKETS})"
    return f"""
    SELECT * FROM (
        SELECT *, row_number() OVER (ORDER BY {order_by}) AS rank
        FROM (SELECT *, row_number() OVER (PARTITION BY {salt} ORDER BY {order_by}) AS rank_in_part FROM ({source_sql}))
        WHERE max_results <= {_HEAP_LIMIT} OR rank_in_part <= max_results)
    WHERE rank <= max_results"""


_ON_STREET_SQL = f"""
SELECT * FROM {{enriched}}
WHERE occupancystate = status
  AND (coalesce(street_name, '') = '' OR {contains_pattern_sql("upper(blockface)", "upper(street_name)")})
"""

_SEARCH_STREET_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION search_street(
    street_name STRING DEFAULT '',
    status STRING DEFAULT '{DEFAULT_STATUS}',
    max_results INT DEFAULT {DEFAULT_LIMIT})
RETURNS TABLE (rank INT, spaceid STRING, address STRING, lat DOUBLE, lng DOUBLE, status STRING)
COMMENT 'Spots in a status whose label contains street_name; % and _ are wildcards'
RETURN SELECT rank, spaceid, if(blockface <> '', blockface, '{UNKNOWN_LOCATION}'), latitude, longitude, occupancystate
FROM ({_build_ranking_sql(_ON_STREET_SQL, "spaceid", "event_timestamp")})
"""

_LABELS_SQL = "SELECT DISTINCT blockface FROM {enriched} WHERE blockface IS NOT NULL"

_LIST_STREETS_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION list_streets(max_results INT DEFAULT {DEFAULT_STREET_LIST_LIMIT})
RETURNS TABLE (rank INT, blockface STRING)
COMMENT 'The first street labels that have at least one event'
RETURN SELECT rank, blockface FROM ({_build_ranking_sql(_LABELS_SQL, "blockface")})
"""

# The join key is a latitude band sized to the radius. The origin matches its own band and both adjacent ones.
_LATITUDE_BAND_SQL = (
    f"degrees((greatest(radius_meters, 0) + 1D) / {EARTH_RADIUS_METERS}D)"
)

_AROUND_ADDRESS_SQL = rf"""
SELECT spot.*, lat, lon
FROM {{enriched}} AS spot
JOIN (
    SELECT lat, lon, step + floor(
               coalesce(lat, raise_error(format_string({{unknown}}, coalesce(address, '')))) / {_LATITUDE_BAND_SQL}) AS band
    FROM (SELECT min(lat) AS lat, min(lon) AS lon
          FROM {_PLACES_VIEW}
          WHERE place = trim(regexp_replace(upper(address), '[ \t\r\n]+', ' ')))
    LATERAL VIEW explode(array(-1, 0, 1)) steps AS step
) AS origin ON floor(latitude / {_LATITUDE_BAND_SQL}) = band
"""

_AROUND_POINT_SQL = f"SELECT * FROM {{enriched}} WHERE latitude >= lat - {_LATITUDE_BAND_SQL} AND latitude <= lat + {_LATITUDE_BAND_SQL}"


def _build_search_near_sql(
    function_name: str, origin_params: str, candidates_sql: str, origin_description: str
) -> str:
    within_radius_sql = f"""
    SELECT * FROM (
        SELECT *, 2 * {EARTH_RADIUS_METERS}D * asin(least(1D, sqrt(
            pow(sin(radians(latitude - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)))) AS meters
        FROM ({candidates_sql})
        WHERE occupancystate = status AND abs(latitude) <= 90 AND abs(longitude) <= 180)
    WHERE meters <= radius_meters"""
    return f"""
    CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(
        {origin_params},
        status STRING DEFAULT '{DEFAULT_STATUS}',
        max_results INT DEFAULT {DEFAULT_LIMIT},
        radius_meters INT DEFAULT {DEFAULT_RADIUS_METERS})
    RETURNS TABLE (
        rank INT, spaceid STRING, address STRING, lat DOUBLE, lng DOUBLE, distance_meters DOUBLE, status STRING)
    COMMENT 'The nearest spots in a status within a radius of {origin_description}'
    RETURN SELECT rank, spaceid, if(blockface <> '', blockface, '{UNKNOWN_LABEL}'), latitude, longitude,
                  round(meters, 1), occupancystate
    FROM ({_build_ranking_sql(within_radius_sql, "meters", "spaceid", "event_timestamp")})"""


_SEARCH_NEAR_SQL = _build_search_near_sql(
    "search_near", "address STRING", _AROUND_ADDRESS_SQL, "an address"
)
_SEARCH_NEAR_POINT_SQL = _build_search_near_sql(
    "search_near_point", "lat DOUBLE, lon DOUBLE", _AROUND_POINT_SQL, "a point"
)


def register_search_functions(
    spark: SparkSession,
    enriched_table: str,
    gazetteer_table: str,
    suffix: str = CITY_SUFFIX,
) -> None:
    """Register ``search_street``, ``list_streets``, ``search_near`` and ``search_near_point`` as SQL functions.

    Data skipping requires predicates known at planning time. ``search_near_point`` therefore reads only its
    latitude band, while ``search_near`` resolves the band from the gazetteer at runtime and filters after the scan.
    """
    get_local_places(
        select_best_candidates(spark.table(gazetteer_table)), suffix
    ).createOrReplaceTempView(_PLACES_VIEW)
    for definition in (
        _SEARCH_STREET_SQL,
        _LIST_STREETS_SQL,
        _SEARCH_NEAR_SQL,
        _SEARCH_NEAR_POINT_SQL,
    ):
        spark.sql(
            definition.replace("{enriched}", enriched_table).replace(
                "{unknown}", sql_literal(UNKNOWN_ADDRESS)
            )
        )
