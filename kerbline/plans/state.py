"""Incrementally maintain a table of each space's current state without rescanning the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.model.events import HISTORY_COLUMNS, current_state
from kerbline.operators.ranking import first_per_key
from kerbline.sources.tables import read_table, replace_table, table_version


def seed_state(spark: SparkSession, history_table: str, state_table: str) -> None:
    """Initialize a missing state table from the history table, if the history table exists."""
    if spark.catalog.tableExists(history_table) and not table_version(
        spark, state_table
    ):
        upsert_state(read_table(spark, history_table), state_table)


def upsert_state(reports_df: DataFrame, state_table: str) -> None:
    """Insert new spaces and update those with a strictly newer event, creating the table if it does not exist.

    The table is replaced atomically, so an interrupted run leaves the existing rows unchanged.
    """
    spark = reports_df.sparkSession
    state_df = current_state(reports_df)
    if table_version(spark, state_table):
        existing_df = read_table(spark, state_table).withColumn(
            "incoming", F.lit(False)
        )
        combined_df = existing_df.unionByName(
            state_df.withColumn("incoming", F.lit(True))
        )
        sort_order = [
            -F.unix_micros("event_timestamp"),
            "incoming",
            "occupancystate",
            "event_timestamp",
        ]
        state_df = first_per_key(combined_df, ["spaceid"], *sort_order)
    replace_table(state_df.select(*HISTORY_COLUMNS), state_table)
