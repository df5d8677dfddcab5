"""Detect invalid, missing and changed records in the meter register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import distance_meters, is_valid_point
from kerbline.functions.times import DAY, seconds_between
from kerbline.model.events import EVENT_KEY, parse_reports
from kerbline.model.inventory import (
    compute_block_centres,
    drop_null_space_ids,
    parse_register,
)
from kerbline.operators.skew import join_dimension
from kerbline.sources.scratch import materialize

_COORDINATE_COLUMNS = ["latitude", "longitude"]


def find_unmatched_ids(raw_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Find reported space IDs missing from the inventory, and suggest a match by normalized alphanumeric ID."""
    unmatched_reports_df = _get_unmatched_reports(
        raw_df, inventory_df.select("spaceid")
    )
    unmatched_ids_df = (
        unmatched_reports_df.groupBy(*EVENT_KEY)
        .agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
        .groupBy("spaceid")
        .agg(
            F.count("*").alias("events"),
            F.min("first").alias("first_landed"),
            F.max("last").alias("last_landed"),
        )
    )
    return _with_likely_id(unmatched_ids_df, inventory_df)


def resolve_sensor_locations(
    raw_df: DataFrame, inventory_df: DataFrame, prior_df: DataFrame
) -> DataFrame:
    """Return the best available location and its ``source`` for sensors with no inventory row or valid coordinates.

    Unmatched IDs are mapped to a meter by normalized alphanumeric ID. The fallback order is the meter's current
    coordinates, its swapped coordinates, its coordinates in the ``prior_df`` inventory, then its block centre.
    """
    spaces_df = materialize(inventory_df)
    located_df = spaces_df.where(is_valid_point(*_COORDINATE_COLUMNS)).select("spaceid")
    reports_df = _get_unmatched_reports(raw_df, located_df)
    unlocated_df = (
        reports_df.select(EVENT_KEY)
        .distinct()
        .groupBy("spaceid")
        .agg(F.count("*").alias("events"))
    )
    unlocated_df = unlocated_df.join(
        spaces_df.select("spaceid", F.col("spaceid").alias("listed")), "spaceid", "left"
    )
    meter_id = F.coalesce("listed", "likely_spaceid", "spaceid").alias("meter_id")
    sensors_df = materialize(
        _with_likely_id(unlocated_df, spaces_df).select("spaceid", meter_id, "events")
    )

    def build_candidate(source: str, lat_col: str, lon_col: str) -> Column:
        fields = (
            F.lit(source).alias("source"),
            F.col(lat_col).alias("latitude"),
            F.col(lon_col).alias("longitude"),
        )
        return F.when(is_valid_point(lat_col, lon_col), F.struct(*fields))

    meters_df = join_dimension(
        spaces_df,
        compute_block_centres(spaces_df).toDF("blockface", "centre_lat", "centre_lon"),
        ["blockface"],
    )
    meters_df = meters_df.join(
        prior_df.select("spaceid", *_COORDINATE_COLUMNS).toDF(
            "spaceid", "prior_lat", "prior_lon"
        ),
        "spaceid",
        "full",
    )
    best_location = F.coalesce(
        build_candidate("inventory", "latitude", "longitude"),
        build_candidate("swapped", "longitude", "latitude"),
        build_candidate("prior", "prior_lat", "prior_lon"),
        build_candidate("block", "centre_lat", "centre_lon"),
    )
    resolved_df = join_dimension(
        sensors_df,
        meters_df.select(
            F.col("spaceid").alias("meter_id"), best_location.alias("best")
        ),
        ["meter_id"],
    )
    return resolved_df.select("spaceid", "meter_id", "best.*", "events").fillna(
        {"source": "none"}
    )


def _get_unmatched_reports(raw_df: DataFrame, spaces_df: DataFrame) -> DataFrame:
    """Return parsed reports whose space ID is not in ``spaces_df``.

    Unmatched IDs are computed first. They are usually few enough to broadcast, which avoids shuffling other reports.
    """
    unmatched_ids_df = materialize(
        raw_df.select("spaceid")
        .dropna()
        .distinct()
        .join(spaces_df, "spaceid", "left_anti")
    )
    return parse_reports(
        join_dimension(raw_df, unmatched_ids_df, ["spaceid"], "left_semi", sized=True)
    )


def _with_likely_id(unmatched_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    normalized_id = F.upper(F.regexp_replace("spaceid", "[^A-Za-z0-9]", "")).alias(
        "core"
    )
    lookup_df = (
        inventory_df.groupBy(normalized_id)
        .agg(F.min("spaceid").alias("likely_spaceid"))
        .where(F.col("core") != "")
    )
    return join_dimension(
        materialize(unmatched_df.select("*", normalized_id)), lookup_df, ["core"]
    ).drop("core")


def compute_sensor_coverage(
    raw_df: DataFrame, inventory_df: DataFrame, as_of: Column, recent_seconds: int = DAY
) -> DataFrame:
    """Count the meters per block that have valid coordinates, have ever reported, and have reported recently."""
    last_seen_df = raw_df.groupBy("spaceid").agg(
        F.max("landed_at").alias("last_landed")
    )
    return (
        inventory_df.join(last_seen_df, "spaceid", "left")
        .groupBy("blockface")
        .agg(
            F.count("*").alias("spaces"),
            F.count_if(is_valid_point(*_COORDINATE_COLUMNS)).alias("located_spaces"),
            F.count("last_landed").alias("reporting_spaces"),
            F.count_if(seconds_between("last_landed", as_of) < recent_seconds).alias(
                "recent_spaces"
            ),
        )
    )


def find_conflicting_rows(register_df: DataFrame) -> DataFrame:
    """Find IDs with conflicting blockfaces or coordinates in the raw register, before inventory deduplication."""
    variants_df = (
        drop_null_space_ids(parse_register(register_df))
        .groupBy("spaceid", "blockface", *_COORDINATE_COLUMNS)
        .count()
    )
    return (
        variants_df.groupBy("spaceid")
        .agg(
            F.sum("count").alias("register_rows"),
            F.count_distinct(F.struct("blockface")).alias("labels"),
            F.count_distinct(F.struct(*_COORDINATE_COLUMNS)).alias("points"),
            F.min("blockface").alias("kept_blockface"),
        )
        .where(F.greatest("labels", "points") > 1)
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Return spaces that differ between two inventory snapshots, with the number of stored events affected."""
    snapshots = [
        snapshot_df.select(
            "spaceid", F.struct("blockface", *_COORDINATE_COLUMNS).alias(name)
        )
        for name, snapshot_df in (("old", old_df), ("new", new_df))
    ]

    def has_changed(field: str) -> Column:
        return ~F.col("old")[field].eqNullSafe(F.col("new")[field])

    is_relabelled = has_changed("blockface")
    is_moved = has_changed("latitude") | has_changed("longitude")
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(is_relabelled & is_moved, "both")
        .when(is_relabelled, "relabelled")
        .when(is_moved, "moved")
    )
    diff_df = (
        snapshots[0]
        .join(snapshots[1], "spaceid", "full")
        .where(change_type.isNotNull())
    )
    changes_df = materialize(
        diff_df.select(
            "spaceid",
            change_type.alias("change"),
            F.col("old.blockface").alias("old_blockface"),
            F.col("new.blockface").alias("new_blockface"),
            distance_meters(
                "old.latitude", "old.longitude", "new.latitude", "new.longitude"
            ).alias("moved_meters"),
        )
    )
    affected_df = parse_reports(
        join_dimension(raw_df, changes_df.select("spaceid"), ["spaceid"], "left_semi")
    )
    event_counts_df = (
        affected_df.select(*EVENT_KEY)
        .distinct()
        .groupBy("spaceid")
        .agg(F.count("*").alias("events_affected"))
    )
    return changes_df.join(event_counts_df, "spaceid", "left").fillna(
        {"events_affected": 0}
    )


def find_coordinate_anomalies(
    inventory_df: DataFrame, max_meters_from_block: float = 500
) -> DataFrame:
    """Find meters whose coordinates are missing, out of range, far from their block's median point, or duplicated."""
    spaces_df = materialize(inventory_df)
    valid_df = spaces_df.where(is_valid_point(*_COORDINATE_COLUMNS))
    centres_df = compute_block_centres(spaces_df).toDF(
        "blockface", "centre_lat", "centre_lon"
    )
    duplicate_points_df = (
        valid_df.groupBy(*_COORDINATE_COLUMNS)
        .agg(F.count("*").alias("sharing"))
        .where(F.col("sharing") > 1)
    )

    distance_from_centre = distance_meters(
        *_COORDINATE_COLUMNS, "centre_lat", "centre_lon"
    )
    is_outlier = distance_from_centre > max_meters_from_block
    anomaly_type = (
        F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), "missing")
        .when(~is_valid_point(*_COORDINATE_COLUMNS), "out_of_range")
        .when(is_outlier, "far_from_block")
        .when(F.col("sharing").isNotNull(), "shared_point")
    )
    joined_df = join_dimension(
        join_dimension(spaces_df, duplicate_points_df, _COORDINATE_COLUMNS),
        centres_df,
        ["blockface"],
    )
    meters_from_block = F.when(is_outlier, distance_from_centre).alias(
        "meters_from_block"
    )
    classified_df = joined_df.select(
        "spaceid", anomaly_type.alias("problem"), meters_from_block
    )
    return classified_df.where(F.col("problem").isNotNull())
