"""Serving view that exposes the enriched data to consumers under a stable name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.sources.tables import create_persistent_view


def publish_serving_view(spark: SparkSession, table: str, view_name: str) -> None:
    """Create ``view_name`` as a view over a stored table without copying its files.

    The view references the external table, so it reflects every rebuild and hides the storage layout.
    It is persisted under the table's storage root, so it is available to any process that opens that root.
    """
    create_persistent_view(spark, view_name, table)


def summarize_serving_view(spark: SparkSession, view_name: str) -> DataFrame:
    """Return the serving view's event counts and latest event time per blockface and occupancy state."""
    return (
        spark.table(view_name)
        .groupBy("blockface", "occupancystate")
        .agg(
            F.count("*").alias("events"),
            F.count("latitude").alias("located_events"),
            F.max("event_timestamp").alias("newest_event"),
        )
    )
