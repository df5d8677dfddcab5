"""Geocode input addresses against a gazetteer and suggest corrections for unresolved ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.defaults import CITY_SUFFIX, DEFAULT_RADIUS_METERS, UNKNOWN_ADDRESS
from kerbline.functions.geo import haversine_meters, is_valid_point
from kerbline.functions.text import normalize
from kerbline.operators.ranking import first_per_key
from kerbline.operators.skew import join_dimension
from kerbline.operators.text_joins import edit_distance_join
from kerbline.sources.scratch import materialize

# Street suffixes that users often omit, in order of precedence.
STREET_TYPES = (" ST", " AVE")


def select_best_candidates(gazetteer: DataFrame) -> DataFrame:
    """Select the valid candidate with the lowest ``priority`` value for each normalised address (``place``)."""
    return first_per_key(
        _get_valid_candidates(gazetteer), ["place"], "priority", "lat", "lon"
    ).drop("priority")


def find_ambiguous_places(
    gazetteer: DataFrame, threshold_meters: float = DEFAULT_RADIUS_METERS
) -> DataFrame:
    """Find addresses with a candidate over ``threshold_meters`` from the selected one, which may misdirect a search."""
    points = (
        _get_valid_candidates(gazetteer)
        .select("place", "lat", "lon")
        .distinct()
        .toDF("place", "other_lat", "other_lon")
    )
    max_distance = F.max(haversine_meters("lat", "lon", "other_lat", "other_lon"))
    return (
        join_dimension(points, select_best_candidates(gazetteer), ["place"], "inner")
        .groupBy(F.col("place").alias("address"), "lat", "lon")
        .agg(F.count("*").alias("points"), max_distance.alias("farthest_meters"))
        .where(F.col("farthest_meters") > threshold_meters)
    )


def get_local_places(places: DataFrame, suffix: str = CITY_SUFFIX) -> DataFrame:
    """Filter to places in the city and strip the city suffix to match user input."""
    local_places = places.where(F.col("place").endswith(suffix))
    return local_places.withColumn(
        "place", F.left("place", F.length("place") - len(suffix))
    )


def geocode(
    requests: DataFrame, places: DataFrame, suffix: str = CITY_SUFFIX
) -> DataFrame:
    """Add the normalised ``place`` and its ``lat`` and ``lon``, or an ``error``, to rows with an ``address``."""
    geocoded = join_dimension(
        requests.withColumn("place", normalize("address")),
        get_local_places(places, suffix),
        ["place"],
    )
    error_message = F.format_string(UNKNOWN_ADDRESS, F.coalesce("address", F.lit("")))
    return geocoded.withColumn("error", F.when(F.col("lat").isNull(), error_message))


def geocode_address(
    gazetteer: DataFrame, address: str, suffix: str = CITY_SUFFIX
) -> tuple[float, float]:
    """Return the latitude and longitude of an address. Raises ``LookupError`` if it is unknown."""
    candidates = gazetteer.where(
        normalize("address") == F.concat(normalize(F.lit(address)), F.lit(suffix))
    )
    place = select_best_candidates(candidates).first()
    if place is None:
        raise LookupError(UNKNOWN_ADDRESS % address)
    return place["lat"], place["lon"]


def suggest_addresses(
    requests: DataFrame,
    places: DataFrame,
    max_edits: int = 2,
    suffix: str = CITY_SUFFIX,
) -> DataFrame:
    """Suggest the most likely known address for each unresolved request."""
    places = materialize(places)
    unresolved = geocode(
        requests.select("request_id", "address"), places, suffix
    ).where(F.col("error").isNotNull())
    unresolved = materialize(
        unresolved.select("request_id", F.col("place").alias("typed"))
    )
    known_addresses = get_local_places(places, suffix).select(
        F.col("place").alias("known")
    )
    corrections = suggest_corrections(
        unresolved.select("typed").where(F.col("typed") != "").distinct(),
        known_addresses,
        max_edits,
    )
    suggestions = join_dimension(unresolved, corrections, ["typed"]).fillna(
        {"reason": "none"}
    )
    return suggestions.select(
        "request_id", F.col("known").alias("suggestion"), "reason", "edits"
    )


def suggest_corrections(
    input_addresses: DataFrame, known_addresses: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return the best ``known`` match for each ``typed`` value that has one, with ``reason`` and ``edits``.

    Appending a street type takes precedence over spelling corrections, which are ranked by edit distance.
    """
    completions = F.array(
        *[F.concat("typed", F.lit(street_type)) for street_type in STREET_TYPES]
    )
    suffix_matches = input_addresses.select(
        "typed", F.posexplode(completions).alias("cost", "known")
    ).join(known_addresses, "known")
    fuzzy_matches = edit_distance_join(
        input_addresses, known_addresses, max_edits
    ).withColumn("cost", F.col("edits") + len(STREET_TYPES))
    candidates = suffix_matches.unionByName(fuzzy_matches, allowMissingColumns=True)
    best_matches = first_per_key(candidates, ["typed"], "cost", "known", "edits")
    reason = F.when(F.col("edits").isNull(), "street_type").otherwise("spelling")
    return best_matches.select("typed", "known", reason.alias("reason"), "edits")


def _get_valid_candidates(gazetteer: DataFrame) -> DataFrame:
    valid_candidates = gazetteer.where(
        F.col("address").isNotNull() & is_valid_point("lat", "lon")
    )
    return valid_candidates.withColumn("place", normalize("address"))
