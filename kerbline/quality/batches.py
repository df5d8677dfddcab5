"""Reconcile landed hourly batches with the resulting event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.columns import min_struct
from kerbline.functions.times import (
    HOUR,
    add_seconds,
    period_number,
    period_start,
    seconds_between,
)
from kerbline.model.events import EVENT_KEY, is_timed, parse_reports
from kerbline.operators.skew import (
    subdivide_scan_splits,
    is_hot_key,
    join_dimension,
    aggregate_by_key,
)
from kerbline.operators.timeline import Timeline
from kerbline.sources.scratch import materialize


def audit_batches(raw_df: DataFrame) -> DataFrame:
    """Count new, resent, duplicate, late-arriving and unparseable records per batch.

    A new event is late if its timestamp precedes the previous batch's landing time.
    """
    batch_pairs_df = _pair_consecutive_timestamps(
        raw_df.select(F.col("landed_at").alias("previous")).distinct(),
        "previous",
        "landed_at",
    )

    def count_occurrences(df: DataFrame) -> DataFrame:
        first_landed_at = F.min("landed_at").over(Window.partitionBy(*EVENT_KEY))
        return (
            df.groupBy(*EVENT_KEY, "landed_at")
            .count()
            .withColumn("is_new", F.col("landed_at") == first_landed_at)
        )

    # Partition by event so task size stays bounded even for a high-volume sensor.
    reports_df = parse_reports(subdivide_scan_splits(raw_df, ["spaceid", "eventtime"]))
    partition_cols = ["spaceid", "event_timestamp"]
    occurrences_df = aggregate_by_key(
        reports_df,
        partition_cols,
        is_hot_key(parse_reports(raw_df), partition_cols),
        count_occurrences,
    )
    occurrences_df = join_dimension(
        occurrences_df, batch_pairs_df, ["landed_at"], sized=True
    )
    is_new = F.col("is_new")
    event_time = F.col("event_timestamp")
    row_count = F.col("count")
    return occurrences_df.groupBy("landed_at").agg(
        F.sum(row_count).alias("raw_rows"),
        F.count_if(is_new).alias("new_keys"),
        F.count_if(~is_new).alias("resent_keys"),
        F.sum(row_count - 1).alias("repeated_rows"),
        F.count_if(is_new & (event_time < F.col("previous"))).alias("late_keys"),
        F.sum(F.when(event_time.isNull(), row_count).otherwise(0)).alias(
            "unreadable_rows"
        ),
    )


def find_poll_outages(raw_df: DataFrame) -> DataFrame:
    """Find gaps of consecutive UTC hours with no landed data, and count each gap's events found in other batches."""
    polled_hours_df = raw_df.select(
        period_start("landed_at", HOUR).alias("polled")
    ).distinct()
    gaps_df = (
        _pair_consecutive_timestamps(polled_hours_df, "polled", "gap_end")
        .select(add_seconds("polled", HOUR).alias("gap_start"), "gap_end")
        .withColumn(
            "missed_hours", (seconds_between("gap_start", "gap_end") / HOUR).cast("int")
        )
        .where(F.col("missed_hours") > 0)
    )
    gap_hours = F.sequence(
        period_number("gap_start", HOUR), period_number("gap_end", HOUR) - 1
    )
    missed_hours_df = materialize(
        gaps_df.select("gap_start", F.explode(gap_hours).alias("hour"))
    )
    events_df = parse_reports(raw_df).select(
        *EVENT_KEY, period_number("event_timestamp", HOUR).alias("hour")
    )
    recovered_df = (
        join_dimension(events_df, missed_hours_df, ["hour"], "inner")
        .distinct()
        .groupBy("gap_start")
        .count()
    )
    return (
        gaps_df.join(recovered_df, "gap_start", "left")
        .fillna({"count": 0})
        .withColumnRenamed("count", "recovered_events")
    )


def find_conflicting_reports(raw_df: DataFrame) -> DataFrame:
    """Find events with conflicting states, returning the state retained in the history and the latest one reported."""

    def aggregate_conflicts(df: DataFrame) -> DataFrame:
        per_state_df = df.groupBy(*EVENT_KEY, "occupancystate").agg(
            F.count("*").alias("reports"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
        per_event_df = per_state_df.groupBy(*EVENT_KEY).agg(
            F.sum("reports").alias("reports"),
            F.count("*").alias("states"),
            min_struct("first", "occupancystate")["occupancystate"].alias("kept_state"),
            min_struct(-F.unix_micros("last"), "occupancystate")[
                "occupancystate"
            ].alias("latest_state"),
            F.max("last").alias("last_landed"),
        )
        return per_event_df.where(F.col("states") > 1)

    conflicts_df = aggregate_by_key(
        parse_reports(raw_df).where(is_timed()),
        ["spaceid"],
        is_hot_key(raw_df, ["spaceid"]),
        aggregate_conflicts,
    )
    is_correction_ignored = ~F.col("kept_state").eqNullSafe(F.col("latest_state"))
    detail_cols = ["reports", "states", "kept_state", "latest_state", "last_landed"]
    return conflicts_df.select(
        "spaceid",
        "event_timestamp",
        *detail_cols,
        is_correction_ignored.alias("correction_ignored"),
    )


def _pair_consecutive_timestamps(
    timestamps_df: DataFrame, time_col: str, next_col: str
) -> DataFrame:
    """Pair each timestamp in ``time_col`` with the following one as ``next_col``. Timestamps must be distinct."""
    pairs_df = (
        Timeline.single(materialize(timestamps_df), time_col)
        .with_next(**{next_col: time_col})
        .rows
    )
    return materialize(
        pairs_df.where(F.col(next_col).isNotNull()).select(time_col, next_col)
    )
