"""Approximate aggregations using mergeable sketches whose size does not grow with the data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import ColumnOrName
from kerbline.functions.text import normalize
from kerbline.functions.times import seconds_between, utc_date
from kerbline.model.events import EVENT_KEY, is_timed
from kerbline.model.inventory import join_block_labels
from kerbline.operators.frequent import find_frequent_items

# 2 ** 14 registers give a standard error below one percent.
_HLL_PRECISION = 14


def active_spaces(raw_reports: DataFrame) -> DataFrame:
    """Estimate distinct sensors per UTC ingestion date and over the seven days ending on that date.

    The reports are scanned once; the weekly estimate is a union of seven daily HyperLogLog sketches.
    """
    # Hash the ids first because the sketch ignores empty strings.
    space_hash = F.when(F.col("spaceid").isNotNull(), F.xxhash64("spaceid"))
    daily_sketches = raw_reports.groupBy(utc_date("landed_at").alias("landed_on")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(space_hash, _HLL_PRECISION).alias("sketch"),
    )
    is_same_day = F.col("day") == F.col("landed_on")
    return (
        daily_sketches.withColumn(
            "day",
            F.explode(F.array(*[F.date_add("landed_on", days) for days in range(7)])),
        )
        .groupBy("day")
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("raw_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_spaces"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_spaces"),
        )
        .where(F.col("raw_rows").isNotNull())
    )


def landing_delay(reports: DataFrame) -> DataFrame:
    """Estimate latency percentiles from event time to first ingestion, per UTC date of first ingestion."""
    first_ingestions = (
        reports.where(is_timed())
        .groupBy(*EVENT_KEY)
        .agg(F.min("landed_at").alias("landed_at"))
    )
    return first_ingestions.groupBy(utc_date("landed_at").alias("day")).agg(
        F.count("*").alias("events"),
        *_percentiles(seconds_between("event_timestamp", "landed_at"), (50, 90, 99)),
    )


def stay_quantiles(
    stays: DataFrame, inventory: DataFrame, is_hot_key: Column | None = None
) -> DataFrame:
    """Estimate the p25, p50 and p95 duration of completed stays per block."""
    completed_stays = stays.where(F.col("ended_at").isNotNull()).select(
        "spaceid", "stay_seconds"
    )
    labelled = join_block_labels(completed_stays, inventory, is_hot_key)
    return labelled.groupBy("blockface").agg(
        F.count("*").alias("stays"), *_percentiles("stay_seconds", (25, 50, 95))
    )


def frequent_addresses(requests: DataFrame, support: float = 0.002) -> DataFrame:
    """Return every address whose share of requests is at least ``support``, and none below half that threshold.

    Counts come from a frequent-items sketch whose frequency error is less than a quarter of ``support``.
    """
    addresses = requests.select(normalize("address").alias("address")).where(
        F.col("address") != ""
    )
    frequent = find_frequent_items([addresses], math.ceil(2 / support)).where(
        F.col("count") >= 0.75 * support * F.col("total")
    )
    return frequent.select("item", "count", "total").toDF(
        "address", "estimated_requests", "total_requests"
    )


def _percentiles(seconds: ColumnOrName, percents: Sequence[int]) -> list[Column]:
    """Build ``p<percent>_seconds`` columns from a single sketch with a relative rank error of 0.001."""
    estimates = F.percentile_approx(
        seconds, [percent / 100 for percent in percents], 1_000
    )
    return [
        estimates[index].alias(f"p{percent}_seconds")
        for index, percent in enumerate(percents)
    ]
