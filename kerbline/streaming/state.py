"""Live occupancy state of each parking space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.columns import min_struct
from kerbline.model.events import newest_first_order, parse_reports
from kerbline.streaming.live_table import LiveTable
from kerbline.streaming.runner import start

_KEYS = ["spaceid"]


def stream_space_states(
    raw: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Track the latest event per space from a stream of raw reports, which may arrive out of order.

    The streaming state is one row per space. Partial aggregation reduces high-volume sensors before the shuffle.
    """
    reports = parse_reports(raw.where(F.col("spaceid").isNotNull()))
    states = (
        reports.groupBy(*_KEYS)
        .agg(
            min_struct(*newest_first_order(reports)).alias("newest"),
            F.max("landed_at").alias("last_landed"),
        )
        .select(
            *_KEYS, "newest.occupancystate", "newest.event_timestamp", "last_landed"
        )
    )
    return start(states, LiveTable(table, _KEYS).upsert, checkpoint, interval)


def read_space_states(spark: SparkSession, table: str) -> DataFrame:
    return LiveTable(table, _KEYS).read(spark)
