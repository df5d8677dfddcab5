"""Read Parquet exports of the service's feeds and logs, and derive the core DataFrames from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.model import events
from kerbline.model.inventory import clean_inventory, enrich_events, drop_null_space_ids
from kerbline.operators.sizes import fits_broadcast
from kerbline.operators.skew import subdivide_scan_splits, is_hot_key, join_dimension
from kerbline.operators.timeline import Timeline
from kerbline.sources.scratch import materialize

TABLES = {
    "sensor_events": schemas.SENSOR_EVENTS_SCHEMA,
    "feed_polls": schemas.FEED_POLLS_SCHEMA,
    "meter_inventory": schemas.RAW_INVENTORY_SCHEMA,
    "meter_inventory_prior": schemas.RAW_INVENTORY_SCHEMA,
    "gazetteer": schemas.GAZETTEER_SCHEMA,
    "address_requests": schemas.ADDRESS_REQUESTS_SCHEMA,
    "street_requests": schemas.STREET_REQUESTS_SCHEMA,
    "chat_replies": schemas.CHAT_REPLIES_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reader for ``TABLES``, each a file or folder at ``<folder>/<name>.parquet``. Unused tables may be absent."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def reports(self, of_spaces: DataFrame | None = None) -> DataFrame:
        """Return the landed sensor reports with parsed timestamps, including duplicates.

        If ``of_spaces`` is given, filter to those spaces before parsing.
        """
        raw_df = self.table("sensor_events")
        if of_spaces is not None:
            raw_df = join_dimension(
                raw_df, of_spaces.select("spaceid"), ["spaceid"], "left_semi"
            )
        return events.parse_reports(raw_df)

    def history(self) -> DataFrame:
        return events.occupancy_history(self.reports())

    def current_state(self) -> DataFrame:
        return events.current_state(self.reports())

    def is_hot_space(self) -> Column:
        """Flag hot keys: spaces with too many events for one task. Only the ``spaceid`` column is scanned."""
        return is_hot_key(self.table("sensor_events"), ["spaceid"])

    def timeline(self) -> Timeline:
        reports_df = events.parse_reports(
            subdivide_scan_splits(self.table("sensor_events"), ["spaceid"])
        )
        return events.build_report_timeline(reports_df, self.is_hot_space())

    def inventory(self, snapshot: str = "meter_inventory") -> DataFrame:
        return drop_null_space_ids(clean_inventory(self.table(snapshot)))

    def spaces_where(self, condition: Column) -> DataFrame:
        """Filter the inventory. If the size estimate is large, materialize it, as its actual size may allow a broadcast."""
        spaces_df = self.inventory().where(condition)
        return spaces_df if fits_broadcast(spaces_df) else materialize(spaces_df)

    def enriched(self, space_filter: Column | None = None) -> DataFrame:
        """Return the history with labels and coordinates, optionally only for inventory rows matching ``space_filter``."""
        inventory_df = (
            self.inventory()
            if space_filter is None
            else self.spaces_where(space_filter)
        )
        history_df = events.occupancy_history(
            self.reports(of_spaces=None if space_filter is None else inventory_df)
        )
        return enrich_events(
            history_df,
            inventory_df,
            None if fits_broadcast(inventory_df) else self.is_hot_space(),
        )

    def oldest_landing(self) -> Column:
        return self.table("sensor_events").agg(F.min("landed_at")).scalar()

    def newest_landing(self) -> Column:
        """Return the latest ``landed_at``, which serves as the export's as-of time."""
        return self.table("sensor_events").agg(F.max("landed_at")).scalar()
