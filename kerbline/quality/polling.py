"""Data quality metrics for polling: events lost to the poll limit and time spent serving stale state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.defaults import EVENTS_PER_POLL, UNKNOWN_LOCATION
from kerbline.functions.text import text_or
from kerbline.functions.times import DAY, MICROS, period_start, utc_date
from kerbline.model.events import EVENT_KEY, parse_reports
from kerbline.operators.timeline import Timeline
from kerbline.schemas import VACANT
from kerbline.sources.scratch import materialize


def simulate_polling_losses(
    raw: DataFrame, intervals: Sequence[int] = (60, 15), limit: int = EVENTS_PER_POLL
) -> DataFrame:
    """Simulate polling for the latest ``limit`` events at each interval (in minutes), per UTC day with landed rows.

    ``fresh_events`` counts events since the previous poll. Those over the limit are lost, and a poll under the
    limit is padded with older events. ``needed_limit`` is the smallest limit that avoids any loss that day.
    """
    if any(minutes < 1 or DAY % (60 * minutes) for minutes in intervals):
        raise ValueError("an interval must divide a day")
    interval_minutes = F.explode(F.lit(list(intervals)))
    interval_micros = F.col("interval_minutes").cast("long") * 60 * MICROS
    event_micros = F.unix_micros("event_timestamp")
    events = (
        parse_reports(raw).select(EVENT_KEY).dropna(subset="event_timestamp").distinct()
    )
    minute_counts = events.groupBy(
        (event_micros + F.pmod(-event_micros, 60 * MICROS)).alias("at")
    ).agg(F.count("*").alias("fresh"))
    next_poll = F.col("at") + F.pmod(-F.col("at"), interval_micros)
    bucketed_counts = minute_counts.withColumn(
        "interval_minutes", interval_minutes
    ).withColumn("at", next_poll)
    days = raw.select(
        F.unix_micros(period_start("landed_at", DAY)).alias("midnight")
    ).distinct()
    poll_times = F.explode(
        F.sequence("midnight", F.col("midnight") + DAY * MICROS - 1, interval_micros)
    )
    polls = bucketed_counts.unionByName(
        days.withColumn("interval_minutes", interval_minutes).withColumn(
            "at", poll_times
        ),
        True,
    )
    polls = polls.groupBy("interval_minutes", F.timestamp_micros("at").alias("at")).agg(
        F.coalesce(F.sum("fresh"), F.lit(0)).alias("fresh"),
        (F.count("midnight") > 0).alias("is_reported"),
    )

    poll_timeline = Timeline.of(
        materialize(polls).withColumn("so_far", F.col("fresh")),
        "interval_minutes",
        "at",
    )
    fresh_returned = F.least("fresh", F.lit(limit))
    reported_polls = poll_timeline.running_totals("so_far").rows.where("is_reported")
    return reported_polls.groupBy("interval_minutes", utc_date("at").alias("day")).agg(
        F.sum("fresh").alias("fresh_events"),
        F.sum(F.col("fresh") - fresh_returned).alias("lost_events"),
        F.sum(F.least("so_far", F.lit(limit)) - fresh_returned).alias(
            "repeated_events"
        ),
        F.count_if(F.col("fresh") > limit).alias("lossy_polls"),
        F.max("fresh").alias("needed_limit"),
    )


def compute_serving_accuracy(
    timeline: Timeline, inventory: DataFrame, since: Column, until: Column
) -> DataFrame:
    """Compute, per block, how long spaces were served as vacant, wrongly served as vacant, or vacant but not served as such.

    A space's actual state at any time comes from its latest event by event time, regardless of when it landed.
    Its served state considers only events that have already landed. ``timeline`` must include ``landed_at``.
    """

    def build_state_changes(events: DataFrame) -> DataFrame:
        """Emit an actual state change at each event's timestamp and a served state change at its landing time."""
        # Encode as 2 * timestamp + vacancy bit, so that the maximum identifies the latest event and its state.
        encoded_state = 2 * F.unix_micros("event_timestamp") + _flag(
            F.col("occupancystate") == VACANT
        )
        null_value = F.lit(None)
        stacked = F.stack(
            F.lit(2),
            "event_timestamp",
            encoded_state,
            null_value,
            "landed_at",
            null_value,
            encoded_state,
        )
        changes = events.select(
            "spaceid", stacked.alias("event_timestamp", "actual", "served")
        )
        return changes.groupBy(*EVENT_KEY).agg(
            F.max("actual").alias("actual"), F.max("served").alias("served")
        )

    intervals = (
        timeline.map(build_state_changes)
        .running_maxima("actual", "served")
        .with_next(next_at="event_timestamp")
        .rows
    )
    duration_micros = F.unix_micros(F.least("next_at", until)) - F.unix_micros(
        F.greatest("event_timestamp", since)
    )
    vacant, offered = (_flag(F.col(name) % 2 != 0) for name in ("actual", "served"))
    metric_flags = {
        "offered": offered,
        "wrong": offered * (1 - vacant),
        "hidden": vacant * (1 - offered),
    }
    duration_aggs = [
        F.sum(F.greatest(duration_micros, F.lit(0)) * flag).cast("double").alias(name)
        for name, flag in metric_flags.items()
    ]
    per_space = (
        intervals.groupBy("spaceid")
        .agg(*duration_aggs)
        .join(inventory, "spaceid", "left")
    )
    return per_space.groupBy(
        text_or("blockface", UNKNOWN_LOCATION).alias("address")
    ).agg(
        *[(F.sum(name) / MICROS).alias(f"{name}_seconds") for name in metric_flags],
        F.try_divide(F.sum("wrong"), F.sum("offered")).alias("wrong_share"),
    )


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)
