"""Metrics on invalid and empty assistant replies over a one-hour sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.assistant.replies import parse_replies
from kerbline.streaming.live_table import LiveTable
from kerbline.streaming.runner import start

_KEYS = ["window_start"]


def stream_reply_windows(
    replies: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Count replies in one-hour windows that slide every 15 minutes. Replies may arrive out of order.

    The streaming state is three counters per window, small enough to retain for late replies.
    """
    window_metrics = (
        parse_replies(replies)
        .groupBy(
            F.window("replied_at", "1 hour", "15 minutes")["start"].alias(
                "window_start"
            )
        )
        .agg(
            F.count("*").alias("replies"),
            F.count_if(~F.col("valid")).alias("invalid"),
            F.count_if(F.col("spot_count") == 0).alias("without_spots"),
        )
        .withColumn("invalid_share", F.col("invalid") / F.col("replies"))
    )
    return start(window_metrics, LiveTable(table, _KEYS).upsert, checkpoint, interval)


def read_reply_windows(spark: SparkSession, table: str) -> DataFrame:
    return LiveTable(table, _KEYS).read(spark)
