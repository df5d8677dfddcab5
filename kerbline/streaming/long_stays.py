"""Alerts for cars that stay a day or more, updated or retracted when late events invalidate them.

Events are summarized per space and week in the ``marks`` column: the first event, plus the boundaries of stays
that are long or may extend into another week. These summaries yield the same long stays as the full history.
An incoming event, however late, therefore only requires reprocessing its own space and week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.analytics.stays import sessionize_stays
from kerbline.functions.times import DAY, WEEK, period_start, seconds_between
from kerbline.model.events import (
    history_timeline,
    is_timed,
    parse_reports,
    build_report_timeline,
)
from kerbline.operators.sizes import fits_broadcast
from kerbline.operators.skew import join_dimension
from kerbline.operators.unseen import possible_matches
from kerbline.schemas import OCCUPIED, VACANT
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import append_rows, read_weeks, get_distinct_weeks
from kerbline.streaming.live_table import LiveTable
from kerbline.streaming.runner import start

LONG_STAY_SECONDS = DAY

# A row holds either the ``marks`` of a space and week, or a micro-batch's ``last_landed``, which sets the as-of time.
_KEYS = ["spaceid", "week", "last_landed"]
_SPACE_WEEK = ["spaceid", "week"]


def stream_stay_alerts(
    raw: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Track long stays from a stream of raw reports, which may arrive out of order.

    ``table`` holds the weekly summaries, and ``<table>_reports`` logs the reports for replay. Replays
    deduplicate the reports, so logging a micro-batch twice is safe.
    """
    log_table = f"{table}_reports"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_rows(batch_df.where(is_timed()), log_table, by_week_of="event_timestamp")
        affected_weeks = materialize(
            _with_week(batch_df)
            .groupBy(*_SPACE_WEEK)
            .agg(F.max("landed_at").alias("last_landed"))
        )
        summaries = _summarize_weekly_events(
            _read_logged_reports(log_table, affected_weeks.select(_SPACE_WEEK).dropna())
        )
        as_of_df = affected_weeks.agg(F.max("last_landed").alias("last_landed"))
        LiveTable(table, _KEYS).upsert(
            summaries.unionByName(as_of_df, allowMissingColumns=True), batch_id
        )

    return start(parse_reports(raw), process_batch, checkpoint, interval)


def read_stay_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Return stays of at least 24 hours. Open stays have a null ``ended_at`` and run to the latest landing time."""
    summaries = LiveTable(table, _KEYS).read(spark)
    as_of = (
        summaries.where(F.col("spaceid").isNull()).agg(F.max("last_landed")).scalar()
    )
    # A weekly summary has at most 17 events, so there are no hot keys.
    stays = sessionize_stays(
        history_timeline(
            summaries.select("spaceid", F.inline("marks")), hot=F.lit(False)
        )
    )
    is_long = (
        seconds_between("started_at", F.coalesce("ended_at", as_of))
        >= LONG_STAY_SECONDS
    )
    return stays.where(is_long).select("spaceid", "started_at", "ended_at")


def _with_week(reports: DataFrame) -> DataFrame:
    return reports.withColumn("week", period_start("event_timestamp", WEEK))


def _read_logged_reports(log_table: str, affected_keys: DataFrame) -> DataFrame:
    """Read the logged reports for the affected (space, week) keys, scanning only those weeks of the log.

    The result is materialized because a timeline reads its input up to four times and would rerun the join each time.
    """
    reports = _with_week(
        read_weeks(
            affected_keys.sparkSession,
            log_table,
            get_distinct_weeks(affected_keys, "week"),
        )
    )
    if not fits_broadcast(affected_keys):
        reports = possible_matches(reports, affected_keys, _SPACE_WEEK, "week")
    return materialize(
        join_dimension(reports, affected_keys, _SPACE_WEEK, "left_semi", sized=True)
    )


def _summarize_weekly_events(reports: DataFrame) -> DataFrame:
    """Summarize the reports of each space and week as a ``marks`` array of boundary events."""
    is_occupied = F.col("taken")
    is_first = F.col("was_taken").isNull()
    timeline = build_report_timeline(
        reports.withColumn("spaceid", F.struct(*_SPACE_WEEK))
    )
    states = timeline.with_columns(
        taken=F.col("occupancystate").eqNullSafe(OCCUPIED)
    ).with_previous(was_taken="taken")
    runs = (
        states.where(is_first | (is_occupied != F.col("was_taken")))
        .with_next(until="event_timestamp")
        .rows
    )
    may_be_long = F.col("until").isNull() | (
        seconds_between("event_timestamp", "until") >= LONG_STAY_SECONDS
    )
    start_event = F.struct("occupancystate", "event_timestamp")
    end_event = F.struct(
        F.lit(VACANT).alias("occupancystate"), F.col("until").alias("event_timestamp")
    )
    boundaries = F.when(
        is_occupied & F.col("until").isNotNull(), F.array(start_event, end_event)
    ).otherwise(F.array(start_event))
    grouped_runs = runs.where(is_first | (is_occupied & may_be_long)).groupBy("spaceid")
    return grouped_runs.agg(
        F.flatten(F.collect_list(boundaries)).alias("marks")
    ).select("spaceid.*", "marks")
