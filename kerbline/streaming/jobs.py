"""Registry of streaming jobs, each configured with its source, table and checkpoint under a storage root."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import QueryProgressEvent

from kerbline import schemas
from kerbline.model.events import current_state
from kerbline.plans.lake import Lake
from kerbline.sources.raw_events import filter_valid_events, stream_raw_events
from kerbline.sources.tables import read_table
from kerbline.streaming import (
    activity,
    history,
    long_stays,
    reply_health,
    requests,
    silences,
    state,
)

log = logging.getLogger(__name__)

_RAW_INPUT_OBSERVATION = "raw_input"


class RejectLogger(StreamingQueryListener):
    """Logs a warning when a stream skips corrupt records. Jobs that write the history also persist those records."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if (
            metrics := event.progress.observedMetrics.get(_RAW_INPUT_OBSERVATION)
        ) and metrics["rejected"]:
            log.warning(
                "micro-batch %d skipped %d corrupt documents",
                event.progress.batchId,
                metrics["rejected"],
            )

    def onQueryStarted(self, event: object) -> None:
        """No-op: no input has been read yet."""

    def onQueryTerminated(self, event: object) -> None:
        """No-op: all rejected records have already been logged."""


@dataclass(frozen=True)
class StreamSettings:
    """Job settings. ``source`` is the input directory for requests or replies; events are read from the lake."""

    lake: Lake
    name: str
    interval: str | None = None
    source: str | None = None
    gazetteer: str | None = None

    @property
    def table(self) -> str:
        return self.lake.table(f"live_{self.name}")

    @property
    def sink(self) -> dict[str, str | None]:
        return {
            "table": self.table,
            "checkpoint": self.lake.checkpoint(self.name),
            "interval": self.interval,
        }

    def required(self, setting: str) -> str:
        if getattr(self, setting) is None:
            raise ValueError(f"the stream {self.name} needs a {setting}")
        return getattr(self, setting)


@dataclass(frozen=True)
class StreamJob:
    start: Callable[[SparkSession, StreamSettings], StreamingQuery]
    read: Callable[[SparkSession, StreamSettings], DataFrame]
    writes_history: bool = False


def _read_event_stream(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    raw = stream_raw_events(spark, settings.lake.raw_events)
    return filter_valid_events(
        raw.observe(_RAW_INPUT_OBSERVATION, F.count("rejected").alias("rejected"))
    )


def _start_history(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    lake = settings.lake
    return history.stream_history(
        spark, lake.raw_events, lake.history, lake.history_checkpoint, settings.interval
    )


def _start_activity(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    inventory = read_table(spark, settings.lake.inventory)
    return activity.stream_block_reports(
        _read_event_stream(spark, settings), inventory, **settings.sink
    )


def _start_requests(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    stream_df = spark.readStream.schema(schemas.ADDRESS_REQUESTS_SCHEMA).parquet(
        settings.required("source")
    )
    gazetteer = spark.read.parquet(settings.required("gazetteer"))
    state_df = current_state(read_table(spark, settings.lake.history))
    inventory = read_table(spark, settings.lake.inventory)
    return requests.stream_answers(
        stream_df, gazetteer, state_df, inventory, **settings.sink
    )


def _start_replies(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    stream_df = spark.readStream.schema(schemas.CHAT_REPLIES_SCHEMA).parquet(
        settings.required("source")
    )
    return reply_health.stream_reply_windows(stream_df, **settings.sink)


def _make_event_stream_starter(
    start_fn: Callable[..., StreamingQuery],
) -> Callable[[SparkSession, StreamSettings], StreamingQuery]:
    return lambda spark, settings: start_fn(
        _read_event_stream(spark, settings), **settings.sink
    )


def _make_table_reader(
    read_fn: Callable[[SparkSession, str], DataFrame],
) -> Callable[[SparkSession, StreamSettings], DataFrame]:
    return lambda spark, settings: read_fn(spark, settings.table)


STREAM_JOBS = {
    "history": StreamJob(
        _start_history,
        lambda spark, settings: read_table(spark, settings.lake.history),
        writes_history=True,
    ),
    "enriched": StreamJob(
        lambda spark, settings: history.stream_enriched(
            spark, settings.lake, settings.interval
        ),
        lambda spark, settings: read_table(spark, settings.lake.enriched),
        writes_history=True,
    ),
    "space-states": StreamJob(
        _make_event_stream_starter(state.stream_space_states),
        _make_table_reader(state.read_space_states),
    ),
    "block-activity": StreamJob(
        _start_activity, _make_table_reader(activity.read_block_reports)
    ),
    "long-stays": StreamJob(
        _make_event_stream_starter(long_stays.stream_stay_alerts),
        _make_table_reader(long_stays.read_stay_alerts),
    ),
    "silences": StreamJob(
        _make_event_stream_starter(silences.stream_silences),
        _make_table_reader(silences.read_silences),
    ),
    "near-requests": StreamJob(
        _start_requests, _make_table_reader(requests.read_answers)
    ),
    "reply-health": StreamJob(
        _start_replies, _make_table_reader(reply_health.read_reply_windows)
    ),
}
