"""Extracts and table jobs over a :class:`~kerbline.dataset.Dataset`. All writes go to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.dataset import Dataset
from kerbline.model.events import occupancy_history, parse_reports
from kerbline.plans import extracts, landing
from kerbline.plans.lake import Lake
from kerbline.plans.state import upsert_state
from kerbline.sources.scratch import create_scratch_folder
from kerbline.sources.tables import read_table


def extract_latest_events(spark: SparkSession, dataset_path: str) -> DataFrame:
    """Return the feed's latest 1,000 reports, matching a single poll."""
    return extracts.get_latest_events(
        Dataset(spark, dataset_path).table("sensor_events")
    )


def extract_capped_inventory(spark: SparkSession, dataset_path: str) -> DataFrame:
    """Return a deterministic extract of at most 50,000 register rows, matching a single fetch."""
    return extracts.limit_inventory(
        Dataset(spark, dataset_path).table("meter_inventory")
    )


def land_event_polls(spark: SparkSession, dataset_path: str) -> DataFrame:
    """Write valid feed responses to a landing zone partitioned by batch timestamp, then read them back."""
    landing_path = create_scratch_folder(spark)
    landing.land_polls(Dataset(spark, dataset_path).table("feed_polls"), landing_path)
    return landing.read_landed_polls(spark, landing_path)
