"""Row-limited, deterministically ordered extracts matching a single request to each feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.defaults import EVENTS_PER_POLL, METERS_PER_FETCH
from kerbline.functions.columns import asc_nulls_last
from kerbline.functions.times import parse_timestamp
from kerbline.model.inventory import flatten_register
from kerbline.operators.ranking import take_ordered, rank_top_n
from kerbline.schemas import EVENT_FIELDS


def get_latest_events(raw_df: DataFrame, limit: int = EVENTS_PER_POLL) -> DataFrame:
    """Return the latest ``limit`` raw reports, ranked from 1. Unparseable timestamps sort last."""
    parsed_df = raw_df.select(
        *EVENT_FIELDS, parse_timestamp("eventtime").alias("instant")
    )
    sort_order = [F.desc_nulls_last("instant"), *asc_nulls_last(*EVENT_FIELDS)]
    return rank_top_n(parsed_df, sort_order, limit).select("rank", *EVENT_FIELDS)


def limit_inventory(raw_df: DataFrame, limit: int = METERS_PER_FETCH) -> DataFrame:
    """Return the first ``limit`` rows of the flattened raw register, sorted by all columns."""
    flattened_df = flatten_register(raw_df)
    return take_ordered(flattened_df, asc_nulls_last(*flattened_df.columns), limit)
