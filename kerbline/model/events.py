"""Build the occupancy history and each space's current state from raw sensor reports.

Overlapping polls often produce duplicate events, sometimes with conflicting states. Deduplication always
keeps the earliest ingested report, breaking ties by the lowest state. IDs and states are never normalized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import ColumnOrName, pushdown_barrier
from kerbline.functions.times import parse_timestamp
from kerbline.operators.ranking import first_per_key
from kerbline.operators.sizes import fits_broadcast
from kerbline.operators.skew import is_hot_key
from kerbline.operators.timeline import Timeline, as_of_join
from kerbline.sources.scratch import materialize

# The timestamp comes first because it is nearly unique, so most sort comparisons need only the first column.
EVENT_KEY = ["event_timestamp", "spaceid"]
HISTORY_COLUMNS = ["spaceid", "occupancystate", "event_timestamp"]
FIRST_REPORT_ORDER = ["landed_at", "occupancystate"]


def parse_reports(raw_df: DataFrame) -> DataFrame:
    """Replace the ``eventtime`` string with ``event_timestamp``. Unparseable rows are kept with a null timestamp."""
    return raw_df.withColumn(
        "event_timestamp", pushdown_barrier(parse_timestamp("eventtime"))
    ).drop("eventtime")


def is_timed() -> Column:
    """Return a predicate matching reports that have both a space ID and an event timestamp."""
    return F.col("spaceid").isNotNull() & F.col("event_timestamp").isNotNull()


def occupancy_history(reports: DataFrame) -> DataFrame:
    """Deduplicate reports to one row per space and timestamp, treating nulls as equal."""
    return first_per_key(reports, EVENT_KEY, *FIRST_REPORT_ORDER).select(
        *HISTORY_COLUMNS
    )


def newest_first_order(reports: DataFrame) -> list[ColumnOrName]:
    """Return the sort order that puts a space's current row first, for either reports or history rows."""
    return [
        -F.unix_micros("event_timestamp"),
        *_first_report_order(reports),
        "event_timestamp",
    ]


def current_state(reports: DataFrame) -> DataFrame:
    """Return the latest event for each space, using one with a null timestamp only if there is no other."""
    valid_reports = reports.where(F.col("spaceid").isNotNull())
    return first_per_key(
        valid_reports, ["spaceid"], *newest_first_order(reports)
    ).select(*HISTORY_COLUMNS)


def state_at(
    probes: DataFrame, reports: DataFrame, time_col: str, hot: Column | None = None
) -> DataFrame:
    """Add the ``event_timestamp`` and ``occupancystate`` of each probed ``spaceid`` as of ``time_col``.

    ``reports`` may be raw reports or history rows. Both inputs are scanned more than once. If the probed spaces
    can be broadcast, events for other spaces or after a space's last probe are filtered out before the shuffle.
    Pass ``hot`` to skip the hot-key detection scan of ``reports``.
    """
    hot = is_hot_key(probes, ["spaceid"]) | (
        is_hot_key(reports, ["spaceid"]) if hot is None else hot
    )
    last_probes = probes.groupBy("spaceid").agg(F.max(time_col).alias("_last_probe"))
    event_filter = is_timed()
    # The size estimate is based on all probes. Materializing the aggregate gives its actual size.
    last_probes = (
        last_probes if fits_broadcast(last_probes) else materialize(last_probes)
    )
    if fits_broadcast(last_probes):
        reports = reports.join(last_probes, "spaceid")
        event_filter &= F.col("event_timestamp") <= F.col("_last_probe")
    events = (
        parse_reports(reports) if "eventtime" in reports.columns else reports
    ).where(event_filter)
    return as_of_join(
        probes,
        events,
        "spaceid",
        time_col,
        "event_timestamp",
        _first_report_order(events),
        hot,
    ).drop("landed_at")


def history_timeline(history: DataFrame, hot: Column | None = None) -> Timeline:
    """Build a per-space timeline from the history events that have a space ID and a timestamp."""
    return Timeline.of(history.where(is_timed()), "spaceid", "event_timestamp", hot)


def build_report_timeline(reports: DataFrame, hot: Column | None = None) -> Timeline:
    """Build a timeline directly from reports. For non-hot spaces, deduplication reuses the timeline's shuffle."""
    return history_timeline(reports, hot).first_per_instant(*FIRST_REPORT_ORDER)


def _first_report_order(reports: DataFrame) -> list[str]:
    """Return the available tie-break columns. The history is already deduplicated, so it omits ``landed_at``."""
    return [name for name in FIRST_REPORT_ORDER if name in reports.columns]
