"""Current parking availability per block and per map tile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.defaults import UNKNOWN_LOCATION
from kerbline.functions.geo import is_valid_point, map_tile
from kerbline.functions.text import text_or
from kerbline.schemas import OCCUPIED, VACANT


def availability_by_block(state: DataFrame, inventory: DataFrame) -> DataFrame:
    """Aggregate availability by block label, counting each space that has a current state once."""
    counts = (
        state.join(inventory, "spaceid", "left")
        .groupBy(text_or("blockface", UNKNOWN_LOCATION).alias("address"))
        .agg(*_state_counts(), F.max("event_timestamp").alias("newest_event"))
    )
    known = F.col("vacant") + F.col("occupied")
    other = (F.col("spaces") - known).alias("other")
    share = F.try_divide("vacant", known).alias("vacancy_share")
    return counts.select("address", "vacant", "occupied", other, share, "newest_event")


def availability_by_tile(
    state: DataFrame, inventory: DataFrame, zooms: Sequence[int] = (12, 13, 14, 15)
) -> DataFrame:
    """Count meters by current state per Web Mercator tile and zoom level, with a marker at their centroid."""
    tile_x, tile_y = map_tile("latitude", "longitude", "zoom")
    return (
        inventory.where(is_valid_point("latitude", "longitude"))
        .join(state, "spaceid", "left")
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy("zoom", tile_x.alias("tile_x"), tile_y.alias("tile_y"))
        .agg(
            *_state_counts(),
            F.avg("latitude").alias("marker_lat"),
            F.avg("longitude").alias("marker_lng"),
        )
    )


def _state_counts() -> list[Column]:
    return [
        F.count("*").alias("spaces"),
        F.count_if(F.col("occupancystate") == VACANT).alias("vacant"),
        F.count_if(F.col("occupancystate") == OCCUPIED).alias("occupied"),
    ]
