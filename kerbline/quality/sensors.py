"""Sensor fault detection based on event timing and order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.times import DAY, HOUR, seconds_between
from kerbline.operators.timeline import Timeline


def count_state_transitions(timeline: Timeline) -> DataFrame:
    """Count state transitions between consecutive events at a space. A self-transition suggests a lost event."""
    transition_keys = ["from_state", "to_state"]
    per_space = (
        _with_next_event(timeline)
        .rows.withColumnsRenamed(
            {"occupancystate": "from_state", "next_state": "to_state"}
        )
        .groupBy(*transition_keys, "spaceid")
        .agg(F.count("*").alias("steps"), F.sum("seconds").alias("seconds"))
    )
    totals = per_space.groupBy(*transition_keys).agg(
        F.sum("steps").alias("transitions"),
        F.count("*").alias("spaces"),
        (F.sum("seconds") / F.sum("steps")).alias("mean_seconds"),
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_state"))
    return totals.withColumn("share", F.col("transitions") / outgoing_total)


def find_flapping_bursts(
    timeline: Timeline, max_gap_seconds: float = 60, min_changes: int = 10
) -> DataFrame:
    """Find bursts of events in which a sensor changed state too quickly to reflect real parking activity."""
    is_state_change = ~F.col("occupancystate").eqNullSafe(F.col("next_state"))
    bursts = (
        _with_next_event(timeline)
        .where(F.col("seconds") <= max_gap_seconds)
        .with_columns(steps=F.lit(1), state_changes=is_state_change.cast("int"))
        .merge_touching("next_at", steps=F.sum, state_changes=F.sum)
    )
    return bursts.where(F.col("state_changes") >= min_changes).select(
        "spaceid",
        F.col("event_timestamp").alias("started_at"),
        F.col("next_at").alias("ended_at"),
        (F.col("steps") + 1).alias("events"),
        "state_changes",
    )


def find_clock_errors(
    reports: DataFrame, max_lead_seconds: int = HOUR, max_lag_seconds: int = 365 * DAY
) -> DataFrame:
    """Find spaces with reports whose event time is implausibly far ahead of or behind their landing time.

    A future-dated event remains its space's current state until wall-clock time passes ``frozen_until``.
    """
    lag_seconds = seconds_between("event_timestamp", "landed_at")
    is_future = lag_seconds < -max_lead_seconds
    return (
        reports.where(F.col("spaceid").isNotNull())
        .groupBy("spaceid")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(is_future).alias("future_reports"),
            F.count_if(lag_seconds > max_lag_seconds).alias("ancient_reports"),
            F.max(F.when(is_future, F.col("event_timestamp"))).alias("frozen_until"),
        )
        .where(F.col("future_reports") + F.col("ancient_reports") > 0)
    )


def _with_next_event(timeline: Timeline) -> Timeline:
    """Add the next event's timestamp and state, and the gap in ``seconds``. Drop events with no successor."""
    transitions = timeline.with_next(
        next_at="event_timestamp", next_state="occupancystate"
    )
    return transitions.where(F.col("next_at").isNotNull()).with_columns(
        seconds=seconds_between("event_timestamp", "next_at")
    )
