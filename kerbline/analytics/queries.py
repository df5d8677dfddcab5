"""Usage report queries over a :class:`~kerbline.dataset.Dataset`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import availability, estimates, occupancy
from kerbline.analytics.stays import daily_turnover, sessionize_stays
from kerbline.dataset import Dataset
from kerbline.model.inventory import compute_block_centres
from kerbline.search.geocoding import select_best_candidates
from kerbline.search.near import resolve_requests
from kerbline.sources.scratch import materialize


def current_space_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each space, with its block label and coordinates."""
    data = Dataset(spark, data_dir)
    return data.current_state().join(data.inventory(), "spaceid", "left")


def block_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count currently vacant and occupied spaces per block."""
    data = Dataset(spark, data_dir)
    return availability.availability_by_block(data.current_state(), data.inventory())


def map_tile_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meter counts and current vacancy per map tile at zoom levels 12 to 15."""
    data = Dataset(spark, data_dir)
    return availability.availability_by_tile(data.current_state(), data.inventory())


def parking_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stay, from an arrival to the next departure."""
    return sessionize_stays(Dataset(spark, data_dir).timeline())


def daily_block_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrivals, turnover and median stay duration per block and day."""
    data = Dataset(spark, data_dir)
    timeline = data.timeline()
    return daily_turnover(sessionize_stays(timeline), data.inventory(), timeline.is_hot)


def hourly_block_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted occupancy per block and hour over the full history."""
    return occupancy.hourly_occupancy(_load_occupancy_spans(Dataset(spark, data_dir)))


def weekly_vacancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's typical vacancy rate by weekday and hour."""
    return occupancy.weekly_vacancy(hourly_block_occupancy(spark, data_dir))


def street_occupancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up occupancy to street, daily and citywide totals."""
    return occupancy.street_rollup(hourly_block_occupancy(spark, data_dir))


def busiest_blocks_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten blocks by occupancy rate, along with their rate a week earlier."""
    return occupancy.busiest_blocks(hourly_block_occupancy(spark, data_dir))


def block_full_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a block had no vacant space."""
    return occupancy.find_fully_occupied_periods(
        occupancy.block_occupancy_counts(
            _load_occupancy_spans(Dataset(spark, data_dir))
        )
    )


def approx_active_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sensors reporting each day and over the trailing week."""
    return estimates.active_spaces(Dataset(spark, data_dir).table("sensor_events"))


def approx_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of event ingestion latency."""
    return estimates.landing_delay(Dataset(spark, data_dir).reports())


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p25, p50 and p95 stay duration per block."""
    data = Dataset(spark, data_dir)
    timeline = data.timeline()
    return estimates.stay_quantiles(
        sessionize_stays(timeline), data.inventory(), timeline.is_hot
    )


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently searched addresses with estimated request counts."""
    return estimates.frequent_addresses(
        Dataset(spark, data_dir).table("address_requests")
    )


def _load_occupancy_spans(data: Dataset) -> DataFrame:
    return occupancy.build_occupancy_spans(data.timeline(), data.inventory())
