"""Data quality checks over a :class:`~kerbline.dataset.Dataset`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.dataset import Dataset
from kerbline.plans.lake import Lake
from kerbline.quality import batches, feed, inventory, polling, sensors
from kerbline.sources.scratch import create_scratch_folder
from kerbline.sources.tables import table_location


def infer_feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and types observed in the feed, and when they appeared."""
    return feed.profile_response_fields(Dataset(spark, folder).table("feed_polls"))


def hourly_poll_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count successful, failed and malformed polls per hour."""
    return feed.count_poll_outcomes(Dataset(spark, folder).table("feed_polls"))


def landed_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, duplicate, redelivered, late and unparseable records in each landed batch."""
    return batches.audit_batches(Dataset(spark, folder).table("sensor_events"))


def missed_poll_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Find outages of the hourly poll and count the events from each outage that still arrived."""
    return batches.find_poll_outages(Dataset(spark, folder).table("sensor_events"))


def poll_schedule_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count events lost or redelivered per day under the poll limit, for hourly and 15-minute schedules."""
    return polling.simulate_polling_losses(
        Dataset(spark, folder).table("sensor_events")
    )


def served_vacancy_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute, per block, how long the served state showed false vacancies or missed real ones."""
    data = Dataset(spark, folder)
    return polling.compute_serving_accuracy(
        data.timeline(), data.inventory(), data.oldest_landing(), data.newest_landing()
    )


def conflicting_event_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find events reported with conflicting states, and the corrections that the history ignores."""
    return batches.find_conflicting_reports(
        Dataset(spark, folder).table("sensor_events")
    )


def state_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count state transitions between consecutive events at the same space."""
    return sensors.count_state_transitions(Dataset(spark, folder).timeline())


def flapping_sensor_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find bursts in which a sensor changed state too quickly to reflect real parking activity."""
    return sensors.find_flapping_bursts(Dataset(spark, folder).timeline())


def sensor_clock_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors with clock errors, and the time until which future-dated events block their state updates."""
    return sensors.find_clock_errors(Dataset(spark, folder).reports())


def unmatched_space_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find space IDs that appear in events but not in the inventory, with their most likely match."""
    data = Dataset(spark, folder)
    return inventory.find_unmatched_ids(data.table("sensor_events"), data.inventory())


def locate_unplaced_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the best available location for each sensor without valid coordinates after enrichment."""
    data = Dataset(spark, folder)
    prior_inventory = data.inventory("meter_inventory_prior")
    return inventory.resolve_sensor_locations(
        data.table("sensor_events"), data.inventory(), prior_inventory
    )


def sensor_coverage_by_block(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per block, the meters that have valid coordinates, have ever reported, and are still reporting."""
    data = Dataset(spark, folder)
    return inventory.compute_sensor_coverage(
        data.table("sensor_events"), data.inventory(), data.newest_landing()
    )


def contradicting_inventory_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find spaces with multiple inventory rows whose labels or coordinates conflict."""
    return inventory.find_conflicting_rows(
        Dataset(spark, folder).table("meter_inventory")
    )


def inventory_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the prior and current inventory snapshots and count the affected events."""
    data = Dataset(spark, folder)
    prior_inventory = data.inventory("meter_inventory_prior")
    current_inventory = data.inventory()
    return inventory.diff_snapshots(
        prior_inventory, current_inventory, data.table("sensor_events")
    )


def inventory_coordinate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find meters whose coordinates would exclude them from searches or misplace them on the map."""
    return inventory.find_coordinate_anomalies(Dataset(spark, folder).inventory())
