"""Parking stay sessionization and per-block turnover metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import seconds_between, utc_date
from kerbline.model.inventory import join_block_labels
from kerbline.operators.medians import exact_medians
from kerbline.operators.timeline import Timeline
from kerbline.schemas import OCCUPIED
from kerbline.sources.scratch import materialize


def sessionize_stays(timeline: Timeline) -> DataFrame:
    """Return one row per stay, from an arrival to the space's next event in any other state.

    Repeated ``OCCUPIED`` reports and reporting gaps do not split a stay. An ongoing stay has a null ``ended_at``.
    """
    flagged = timeline.with_columns(
        taken=F.col("occupancystate").eqNullSafe(OCCUPIED)
    ).with_previous(was_taken="taken")
    transitions = flagged.where(~F.col("taken").eqNullSafe(F.col("was_taken")))
    arrivals = transitions.with_next(
        ended_at="event_timestamp", end_state="occupancystate"
    ).rows.where("taken")
    return arrivals.select(
        "spaceid",
        F.col("event_timestamp").alias("started_at"),
        "ended_at",
        "end_state",
        seconds_between("event_timestamp", "ended_at").alias("stay_seconds"),
    )


def daily_turnover(
    stays: DataFrame, inventory: DataFrame, is_hot_key: Column | None = None
) -> DataFrame:
    """Compute arrivals, arrivals per space used and exact median stay duration by block and UTC arrival date."""
    keys = ["blockface", "day"]
    dated_stays = stays.select(
        "spaceid", utc_date("started_at").alias("day"), "stay_seconds"
    )
    labelled = materialize(join_block_labels(dated_stays, inventory, is_hot_key))
    space_counts = labelled.groupBy(*keys, "spaceid").count()
    usage = space_counts.groupBy(*keys).agg(
        F.sum("count").alias("arrivals"), F.count("*").alias("spaces_used")
    )
    return usage.join(exact_medians(labelled, keys, ["stay_seconds"]), keys).select(
        *keys,
        "arrivals",
        "spaces_used",
        (F.col("arrivals") / F.col("spaces_used")).alias("turnover"),
        F.col("stay_seconds").alias("median_stay_seconds"),
    )
