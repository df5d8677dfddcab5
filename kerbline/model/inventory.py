"""Deduplicate the meter register to one row per space and join its attributes to events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import is_valid_point
from kerbline.functions.text import to_number
from kerbline.operators.medians import exact_medians
from kerbline.operators.ranking import first_per_key
from kerbline.operators.skew import join_dimension


def flatten_register(raw_df: DataFrame) -> DataFrame:
    """Flatten the ``latlng`` struct, keeping both coordinates as raw strings."""
    return raw_df.select("spaceid", "blockface", "latlng.latitude", "latlng.longitude")


def parse_register(raw_df: DataFrame) -> DataFrame:
    """Flatten the register and parse its coordinates as numbers, keeping every row."""
    return flatten_register(raw_df).withColumns(
        {name: to_number(name) for name in ("latitude", "longitude")}
    )


def clean_inventory(raw_df: DataFrame) -> DataFrame:
    """Deduplicate by space ID, resolving conflicts by keeping the entire row that sorts first."""
    return first_per_key(
        parse_register(raw_df), ["spaceid"], "blockface", "latitude", "longitude"
    )


def drop_null_space_ids(inventory: DataFrame) -> DataFrame:
    """Drop inventory rows with a null space ID, which no event can reference."""
    return inventory.where(F.col("spaceid").isNotNull())


def compute_block_centres(inventory: DataFrame) -> DataFrame:
    """Compute the median ``latitude`` and ``longitude`` per labelled block. Scans ``inventory`` more than once."""
    valid_spaces = inventory.where(
        is_valid_point("latitude", "longitude") & (F.col("blockface") != "")
    )
    # With fewer than three points, a single outlier would distort the median.
    eligible_blocks = (
        valid_spaces.groupBy("blockface").count().where(F.col("count") >= 3)
    )
    return exact_medians(valid_spaces, ["blockface"], ["latitude", "longitude"]).join(
        eligible_blocks, "blockface", "left_semi"
    )


def enrich_events(
    events: DataFrame, inventory: DataFrame, hot: Column | None = None
) -> DataFrame:
    """Left join each space's label and coordinates to ``events``, keeping one row per event with nulls if unmatched."""
    return join_dimension(events, inventory, ["spaceid"], "left", hot, sized=True)


def get_block_labels(inventory: DataFrame) -> DataFrame:
    """Return the ``spaceid`` and ``blockface`` of spaces with a non-empty label."""
    return inventory.where(F.col("blockface") != "").select("spaceid", "blockface")


def join_block_labels(
    events: DataFrame, inventory: DataFrame, hot: Column | None = None
) -> DataFrame:
    """Add ``blockface`` to ``events``, keeping only events whose space has a non-empty label."""
    return join_dimension(
        events, get_block_labels(inventory), ["spaceid"], "inner", hot
    )
