"""Alerts for sensors that stop reporting, closed when reporting resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.times import HOUR, seconds_between, utc_date
from kerbline.sources.scratch import materialize
from kerbline.streaming.live_table import LiveTable
from kerbline.streaming.runner import start

SILENCE_SECONDS = 48 * HOUR

# The row with a null ``heard_again`` holds a space's latest landing time; each new report replaces it.
_KEYS = ["spaceid", "heard_again"]


def stream_silences(
    raw: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Track reporting gaps from a stream of raw reports, which must arrive in whole batches, in landing order.

    The gap threshold exceeds a day, so reports are pre-aggregated to the first and last landing time per space
    and day. Reports with a null space ID are retained because they also advance the as-of time.
    """
    gap_table = LiveTable(table, _KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_bounds = (
            batch_df.groupBy("spaceid", utc_date("landed_at"))
            .agg(
                F.min("landed_at").alias("first_heard"),
                F.max("landed_at").alias("last_heard"),
            )
            .select("spaceid", "first_heard", "last_heard")
        )
        if gap_table.exists(batch_df.sparkSession):
            daily_bounds = materialize(daily_bounds)
            open_gaps = gap_table.read_before(
                batch_id, daily_bounds.select("spaceid")
            ).where(F.col("heard_again").isNull())
            daily_bounds = daily_bounds.unionByName(
                open_gaps.select(
                    "spaceid", F.col("last_heard").alias("first_heard"), "last_heard"
                )
            )
        next_report_at = F.lead("first_heard").over(
            Window.partitionBy("spaceid").orderBy("last_heard", "first_heard")
        )
        gaps = daily_bounds.select(
            "spaceid", "last_heard", next_report_at.alias("heard_again")
        )
        is_open_or_long = F.col("heard_again").isNull() | (
            seconds_between("last_heard", "heard_again") > SILENCE_SECONDS
        )
        gap_table.upsert(gaps.where(is_open_or_long), batch_id)

    return start(
        raw.select("spaceid", "landed_at"), process_batch, checkpoint, interval
    )


def read_silences(spark: SparkSession, table: str) -> DataFrame:
    """Return gaps of over 48 hours. Open gaps have a null ``heard_again`` and run to the latest landing time."""
    gaps = LiveTable(table, _KEYS).read(spark)
    as_of = gaps.agg(F.max("last_heard")).scalar()
    silent_seconds = seconds_between("last_heard", F.coalesce("heard_again", as_of))
    gap_durations = gaps.select(
        "spaceid", "last_heard", "heard_again", silent_seconds.alias("silent_seconds")
    )
    return gap_durations.where(
        F.col("spaceid").isNotNull() & (F.col("silent_seconds") > SILENCE_SECONDS)
    )
