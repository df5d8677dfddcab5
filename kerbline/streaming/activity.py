"""Running counts of vacant and occupied reports per block and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.defaults import UNKNOWN_LOCATION
from kerbline.functions.text import text_or
from kerbline.functions.times import HOUR, period_start
from kerbline.model.events import EVENT_KEY, is_timed, parse_reports
from kerbline.model.inventory import enrich_events
from kerbline.operators.skew import repartition_by_key
from kerbline.schemas import OCCUPIED, VACANT
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import append_rows, find_missing_rows, table_version
from kerbline.streaming.live_table import LiveTotals
from kerbline.streaming.runner import start

_KEYS = ["address", "hour_start"]
_REPORT_COLUMNS = [*EVENT_KEY, "occupancystate"]
_STATE_BY_COUNT_COLUMN = {"vacant_reports": VACANT, "occupied_reports": OCCUPIED}


def stream_block_reports(
    raw: DataFrame,
    inventory: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count distinct reports from a possibly out-of-order stream. Late reports update the counts for their hour.

    Deduplication state is stored in the table ``<table>_seen``. Without a watermark,
    it would grow without bound if kept in the executors' state stores.
    """
    totals = LiveTotals(table, _KEYS)
    labels_df = materialize(inventory.select("spaceid", "blockface"))

    def process_batch(reports_df: DataFrame, batch_id: int) -> None:
        new_reports_df = _deduplicate_across_batches(
            reports_df, f"{table}_seen", batch_id
        )
        address = text_or("blockface", UNKNOWN_LOCATION)
        hour = period_start("event_timestamp", HOUR)
        counts_df = (
            enrich_events(new_reports_df, labels_df)
            .groupBy(address.alias("address"), hour.alias("hour_start"))
            .agg(
                *[
                    F.count_if(F.col("occupancystate") == state).alias(name)
                    for name, state in _STATE_BY_COUNT_COLUMN.items()
                ]
            )
        )
        totals.upsert(counts_df, batch_id)

    valid_reports_df = parse_reports(
        raw.where(F.col("occupancystate").isin(VACANT, OCCUPIED))
    ).where(is_timed())
    return start(
        valid_reports_df.select(*_REPORT_COLUMNS), process_batch, checkpoint, interval
    )


def read_block_reports(spark: SparkSession, table: str) -> DataFrame:
    return LiveTotals(table, _KEYS).read(spark)


def _deduplicate_across_batches(
    reports_df: DataFrame, seen_table: str, batch_id: int
) -> DataFrame:
    """Record and return the distinct reports not seen in earlier micro-batches. A replay returns the same rows.

    Only the micro-batch's week partitions are read. A replay appends its rows again, which is harmless.
    """
    deduplicated_df = materialize(
        repartition_by_key(reports_df, _REPORT_COLUMNS)
        .distinct()
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
    )
    if table_version(reports_df.sparkSession, seen_table):
        deduplicated_df = materialize(
            find_missing_rows(
                deduplicated_df,
                seen_table,
                _REPORT_COLUMNS,
                among=F.col("batch_id") < batch_id,
            )
        )
    append_rows(deduplicated_df, seen_table, by_week_of="event_timestamp")
    return deduplicated_df
