"""Validation of the assistant's recommendations against the meter inventory and event history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.assistant.replies import spot_markers
from kerbline.functions.geo import is_valid_point
from kerbline.model.events import state_at
from kerbline.operators.proximity import nearest_join
from kerbline.schemas import VACANT
from kerbline.sources.scratch import materialize


def ground_spots(
    replies: DataFrame,
    reports: DataFrame,
    inventory: DataFrame,
    tolerance_meters: float = 10,
) -> DataFrame:
    """Match each recommended spot to the nearest meter within tolerance and check if it was vacant at reply time.

    ``verdict`` is ``no_point``, ``no_meter``, ``no_reading``, ``vacant`` or ``not_vacant``. Spots are matched on
    coordinates only, since their id and address are free text. ``reports`` can be raw reports or event
    history rows.
    """
    markers = spot_markers(replies).select(
        "reply_id", "replied_at", "position", "lat", F.col("lng").alias("lon")
    )
    spot_meters = materialize(
        nearest_join(materialize(markers), inventory, "spaceid", tolerance_meters)
    )
    has_meter = F.col("spaceid").isNotNull()
    spot_states = state_at(spot_meters.where(has_meter), reports, "replied_at")
    verdict = (
        F.when(~is_valid_point("lat", "lon"), "no_point")
        .when(~has_meter, "no_meter")
        .when(F.col("event_timestamp").isNull(), "no_reading")
        .when(F.col("occupancystate") == VACANT, "vacant")
        .otherwise("not_vacant")
    )
    spots = spot_states.unionByName(
        spot_meters.where(~has_meter), allowMissingColumns=True
    )
    return spots.select("reply_id", "position", "spaceid", verdict.alias("verdict"))
