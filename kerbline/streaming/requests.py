"""Streaming nearest-space search for address requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbline.search.geocoding import select_best_candidates
from kerbline.search.near import answer_requests, resolve_requests
from kerbline.search.spots import current_spots
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import append_once, read_table
from kerbline.streaming.runner import start

_ANSWER_COLUMNS = ["request_id", "rank", "spaceid", "distance_meters", "error"]


def stream_answers(
    requests: DataFrame,
    gazetteer: DataFrame,
    state: DataFrame,
    inventory: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """For each request, append the nearest spaces currently in the requested state, or an error.

    The gazetteer, current state and inventory are prepared once at startup and are not refreshed. Each
    micro-batch adds one directory, and existing answers are never read or rewritten.
    """
    places = materialize(select_best_candidates(gazetteer))
    spots = current_spots(state, inventory)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        answers = answer_requests(resolve_requests(batch_df, places), spots)
        append_once(answers.select(_ANSWER_COLUMNS), table, f"batch-{batch_id:09d}")

    return start(requests, process_batch, checkpoint, interval)


def read_answers(spark: SparkSession, table: str) -> DataFrame:
    return read_table(spark, table)
