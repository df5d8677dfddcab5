"""Streaming result tables that are updated incrementally by writing only changed rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.skew import repartition_by_key
from kerbline.sources.tables import (
    append_rows,
    read_table,
    replace_table,
    table_version,
)

_REVISION = "revision"


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table: changes are appended with their micro-batch ID, and reads return the latest row per key.

    Reprocessing a micro-batch appends duplicate rows, which are deduplicated on read. Batch IDs come
    from the stream's checkpoint, so the table and the checkpoint must be managed together.
    """

    name: str
    keys: Sequence[str]
    compact_every: int = 50

    def exists(self, spark: SparkSession) -> bool:
        return table_version(spark, self.name) is not None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._current(read_table(spark, self.name)).drop(_REVISION)

    def read_before(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching the keys in ``keys_df``, as they were before micro-batch ``batch_id``."""
        prior_revisions = read_table(keys_df.sparkSession, self.name).where(
            F.col(_REVISION) < batch_id
        )
        return self._current(
            prior_revisions.join(keys_df.distinct(), keys_df.columns, "left_semi")
        ).drop(_REVISION)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Append one row per changed key, periodically compacting earlier revisions to one row per key."""
        spark = updates_df.sparkSession
        if batch_id % self.compact_every == 0 and self.exists(spark):
            replace_table(
                self._current(
                    read_table(spark, self.name).where(F.col(_REVISION) < batch_id)
                ),
                self.name,
            )
        append_rows(
            updates_df.withColumn(_REVISION, F.lit(batch_id).cast("long")), self.name
        )

    def _current(self, revisions: DataFrame) -> DataFrame:
        value_columns = [name for name in revisions.columns if name not in self.keys]
        return revisions.groupBy(*self.keys).agg(
            *[F.max_by(name, _REVISION).alias(name) for name in value_columns]
        )


class LiveTotals(LiveTable):
    """A live table of counts. Each micro-batch writes only its deltas, so it does not need to read the table."""

    def _current(self, revisions: DataFrame) -> DataFrame:
        totals = [
            F.sum(name).alias(name)
            for name in revisions.columns
            if name not in (*self.keys, _REVISION)
        ]
        # Compaction leaves few rows per key, so deduplication and aggregation can share one shuffle.
        deduplicated = repartition_by_key(revisions, self.keys).distinct()
        return deduplicated.groupBy(*self.keys).agg(
            *totals, F.max(_REVISION).alias(_REVISION)
        )
