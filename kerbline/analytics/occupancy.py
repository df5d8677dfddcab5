"""Time-weighted block occupancy and the reports derived from it.

A state is valid until the space's next event, capped at one day so that an offline sensor stops contributing.
Only time spent ``VACANT`` or ``OCCUPIED`` counts as *observed*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.columns import asc_nulls_last
from kerbline.functions.text import street_of
from kerbline.functions.times import (
    DAY,
    HOUR,
    MICROS,
    add_seconds,
    period_start,
    utc_date,
    utc_hour,
    utc_weekday,
)
from kerbline.model.inventory import get_block_labels, join_block_labels
from kerbline.operators.ranking import rank_top_n_per_group
from kerbline.operators.skew import repartition_by_key
from kerbline.operators.timeline import Timeline
from kerbline.schemas import OCCUPIED, VACANT
from kerbline.sources.scratch import materialize

MAX_HOLD_SECONDS = DAY

# Well above the size of any real block, but any number of spaces can share a placeholder label.
_MAX_SPACES_PER_TASK = 500


def build_occupancy_spans(timeline: Timeline, inventory: DataFrame) -> DataFrame:
    """Return one row per observed span of a space on a labelled block: ``held_from``, ``held_until``, ``occupied``.

    ``crowded`` flags spans from skewed keys (hot sensors and very large blocks) that could overload a single task.
    """
    is_observed = F.col("next_at").isNotNull() & F.col("occupancystate").isin(
        VACANT, OCCUPIED
    )
    span_columns = [
        F.col("event_timestamp").alias("held_from"),
        F.least("next_at", add_seconds("event_timestamp", MAX_HOLD_SECONDS)).alias(
            "held_until"
        ),
        (F.col("occupancystate") == OCCUPIED).alias("occupied"),
    ]
    with_next_event = timeline.with_next(next_at="event_timestamp")
    spans = with_next_event.where(is_observed).map(
        lambda events: events.select("spaceid", *span_columns)
    )
    labels = get_block_labels(inventory)
    oversized = (
        labels.groupBy("blockface").count().where(F.col("count") > _MAX_SPACES_PER_TASK)
    )
    labels = (
        labels.join(oversized, "blockface", "left")
        .withColumn("crowded", F.col("count").isNotNull())
        .drop("count")
    )
    # Non-skewed spans are already partitioned by space, so an unsalted join shuffles only the labels.
    regular_spans = spans.ordinary.join(labels, "spaceid")
    hot_spans = join_block_labels(
        spans.hot, inventory.where(timeline.is_hot), timeline.is_hot
    )
    return regular_spans.unionByName(hot_spans.withColumn("crowded", F.lit(True)))


def hourly_occupancy(spans: DataFrame) -> DataFrame:
    """Compute observed seconds, occupied seconds and the occupancy rate per block and UTC hour."""
    start = F.unix_micros("held_from")
    end = F.unix_micros("held_until")
    null_sum = F.lit(None).cast("double")
    columns = ["blockface", *_span_boundaries(start, end), null_sum.alias("sum")]
    # Spark can split a skewed block only because the aggregation cannot reuse the partitioning on this hash.
    skewed = (
        spans.where("crowded")
        .select(*columns, F.hash("blockface").alias("_block"))
        .hint("rebalance", "_block")
    )
    subtotals = (
        _split_spans_by_hour(skewed)
        .groupBy("blockface", "occupied", "hour")
        .agg(F.sum("micros").alias("sum"))
    )
    subtotals = subtotals.select(
        "blockface",
        *_span_boundaries(F.col("hour"), F.col("hour") + HOUR * MICROS),
        "sum",
    )
    # Repartition by block before exploding into hours. The hourly aggregation then needs no shuffle, and
    # downstream reports aggregate to a few rows before they shuffle.
    combined_spans = (
        spans.where(~F.col("crowded")).select(*columns).unionByName(subtotals)
    )
    occupied_micros = F.when(F.col("occupied"), F.col("micros")).otherwise(0.0)
    totals = (
        _split_spans_by_hour(repartition_by_key(combined_spans, ["blockface"]))
        .groupBy("blockface", "hour")
        .agg(
            F.sum("micros").alias("observed"), F.sum(occupied_micros).alias("occupied")
        )
    )
    return totals.select(
        "blockface",
        F.timestamp_micros("hour").alias("hour_start"),
        (F.col("observed") / MICROS).alias("observed_seconds"),
        (F.col("occupied") / MICROS).alias("occupied_seconds"),
        _occupancy_rate(),
    )


def weekly_vacancy(hourly: DataFrame) -> DataFrame:
    """Compute each block's overall and minimum weekly vacancy rate over observed time, by weekday and hour."""
    observed_micros = _to_micros("observed_seconds")
    vacant_micros = observed_micros - _to_micros("occupied_seconds")
    return hourly.groupBy(
        "blockface",
        utc_weekday("hour_start").alias("weekday"),
        utc_hour("hour_start").alias("hour_of_day"),
    ).agg(
        F.count("*").alias("weeks"),
        (F.sum(vacant_micros) / F.sum(observed_micros)).alias("vacancy_rate"),
        F.min(vacant_micros / observed_micros).alias("worst_vacancy_rate"),
    )


def street_rollup(hourly: DataFrame) -> DataFrame:
    """Aggregate occupancy by street and day, by street, by day and overall. ``level`` identifies the grouping set."""
    level = F.lit(["street_day", "street", "day", "total"])[F.grouping_id().cast("int")]
    # Multi-day totals count a block on its first day only. A distinct count would shuffle each daily row twice.
    is_first_day = (
        F.row_number().over(Window.partitionBy("blockface").orderBy("day")) == 1
    )
    block_count = F.when(F.grouping("day") == 0, F.count("blockface")).otherwise(
        F.count("new_block")
    )
    totals = (
        _daily_totals(hourly)
        .withColumns(
            {
                "street": street_of("blockface"),
                "new_block": F.when(is_first_day, F.col("blockface")),
            }
        )
        .cube("street", "day")
        .agg(
            level.alias("level"),
            block_count.alias("blockfaces"),
            F.sum("observed").alias("observed"),
            F.sum("occupied").alias("occupied"),
        )
    )
    observed_hours = (F.col("observed") / (HOUR * MICROS)).alias("observed_hours")
    return totals.select(
        "level", "street", "day", "blockfaces", observed_hours, _occupancy_rate()
    )


def busiest_blocks(
    hourly: DataFrame, limit: int = 10, min_observed_seconds: int = DAY
) -> DataFrame:
    """Return each day's top blocks by occupancy rate, along with their rate seven days earlier.

    Only blocks with at least ``min_observed_seconds`` of observed time that day are ranked.
    """
    prior_week_window = (
        Window.partitionBy("blockface").orderBy(F.unix_date("day")).rangeBetween(-7, -7)
    )
    candidates = (
        _daily_totals(hourly)
        .select("*", _occupancy_rate())
        .withColumn(
            "week_before_rate", F.first("occupancy_rate").over(prior_week_window)
        )
        .where(F.col("observed") >= min_observed_seconds * MICROS)
    )
    ranked = rank_top_n_per_group(
        candidates,
        ["day"],
        [F.desc("occupancy_rate"), *asc_nulls_last("blockface")],
        limit,
    )
    return ranked.select(
        "day", "rank", "blockface", "occupancy_rate", "week_before_rate"
    )


def block_occupancy_counts(spans: DataFrame) -> Timeline:
    """Compute running ``taken`` and ``free`` counts per block at each change, valid from ``since`` to ``until``."""
    occupied = F.col("occupied").cast("int")
    boundary_deltas = [
        F.struct(
            F.col(boundary).alias("since"),
            (sign * occupied).alias("taken"),
            (sign * (1 - occupied)).alias("free"),
        )
        for boundary, sign in (("held_from", 1), ("held_until", -1))
    ]
    net_deltas = materialize(
        spans.select("blockface", F.inline(F.array(*boundary_deltas)))
        .groupBy("blockface", "since")
        .agg(F.sum("taken").alias("taken"), F.sum("free").alias("free"))
    )
    return (
        Timeline.of(net_deltas, "blockface", "since")
        .running_totals("taken", "free")
        .with_next(until="since")
    )


def find_fully_occupied_periods(counts: Timeline) -> DataFrame:
    """Find maximal periods in :func:`block_occupancy_counts` when a block has an occupied space and none vacant."""
    periods = counts.where((F.col("taken") > 0) & (F.col("free") == 0)).merge_touching(
        "until", taken=F.max
    )
    column_renames = {
        "since": "full_from",
        "until": "full_until",
        "taken": "peak_occupied",
    }
    return periods.select("blockface", *column_renames).withColumnsRenamed(
        column_renames
    )


def _span_boundaries(start: Column, end: Column) -> list[Column]:
    """Encode a span as ``arrival`` and ``departure`` columns. The span is ``occupied`` if the arrival is earlier.

    Consecutive spans of a space usually share one of the two values, so each adds only one new value to the
    compressed shuffle data.
    """
    is_occupied = F.col("occupied")
    return [
        F.when(is_occupied, start).otherwise(end).alias("arrival"),
        F.when(is_occupied, end).otherwise(start).alias("departure"),
    ]


def _split_spans_by_hour(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``hour``, with its duration in that hour as ``micros``.

    A pre-aggregated span (non-null ``sum``) covers exactly one hour and uses ``sum`` as its duration.
    """
    start = F.least("arrival", "departure")
    end = F.greatest("arrival", "departure")
    hour = F.col("hour")
    step = HOUR * MICROS
    is_occupied = F.col("arrival") < F.col("departure")
    micros = F.coalesce(
        "sum", (F.least(end, hour + step) - F.greatest(start, hour)).cast("double")
    )
    hours = F.sequence(start - F.pmod(start, step), end - 1, F.lit(step))
    return spans.withColumn("hour", F.explode(hours)).withColumns(
        {"micros": micros, "occupied": is_occupied}
    )


def _daily_totals(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("blockface", utc_date("hour_start").alias("day")).agg(
        F.sum(_to_micros("observed_seconds")).alias("observed"),
        F.sum(_to_micros("occupied_seconds")).alias("occupied"),
    )


def _to_micros(seconds_column: str) -> Column:
    """Convert seconds to whole microseconds, stored as doubles to avoid overflow.

    Whole numbers sum exactly in any order, so equal rates compare as ties.
    """
    return F.rint(F.col(seconds_column) * MICROS)


def _occupancy_rate() -> Column:
    return (F.col("occupied") / F.col("observed")).alias("occupancy_rate")
