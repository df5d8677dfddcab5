"""Geospatial column expressions using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.columns import ColumnOrName, as_column, clamp

EARTH_RADIUS_METERS = 6_371_008.8


def is_valid_point(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that both coordinates are non-null and in range. Zero is valid; the result is never null."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & latitude.between(-90, 90)
        & longitude.between(-180, 180)
    )


def haversine_meters(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance between two points, assuming both are valid."""
    sin_half_dlat = F.sin(F.radians(as_column(lat2) - as_column(lat1)) / 2)
    sin_half_dlon = F.sin(F.radians(as_column(lon2) - as_column(lon1)) / 2)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_METERS * F.asin(F.least(F.sqrt(haversine), F.lit(1.0)))


def distance_meters(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance, or null if either point is invalid."""
    return F.when(
        is_valid_point(lat1, lon1) & is_valid_point(lat2, lon2),
        haversine_meters(lat1, lon1, lat2, lon2),
    )


def map_tile(
    latitude: ColumnOrName, longitude: ColumnOrName, zoom: ColumnOrName
) -> tuple[Column, Column]:
    """Return Web Mercator tile coordinates (x, y), clamping out-of-bounds points to the edge tiles."""
    tiles_per_axis = F.pow(F.lit(2), zoom)
    x = tiles_per_axis * (as_column(longitude) + 180) / 360
    y = tiles_per_axis * (1 - F.asinh(F.tan(F.radians(latitude))) / math.pi) / 2
    return F.floor(clamp(x, 0, tiles_per_axis - 1)).cast("int"), F.floor(
        clamp(y, 0, tiles_per_axis - 1)
    ).cast("int")
