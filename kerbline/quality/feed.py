"""Profile actual feed responses against the declared schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import pushdown_barrier
from kerbline.functions.json_text import json_type, parse_object_array
from kerbline.functions.times import HOUR, parse_timestamp, period_start
from kerbline.plans.landing import classify_polls
from kerbline.schemas import EVENT_FIELDS, OCCUPIED, VACANT
from kerbline.sources.feed import parse_response, was_answered


def scan_responses(files_df: DataFrame) -> DataFrame:
    """Replace each raw file's ``body`` with its ``outcome`` (ok, empty or corrupt) and data quality metrics."""
    events = F.col("events")

    def count_events(predicate: Callable[[Column], Column]) -> Column:
        return F.coalesce(F.array_size(F.filter(events, predicate)), F.lit(0)).cast(
            "long"
        )

    def has_unexpected_state(event: Column) -> Column:
        return event["occupancystate"].isNull() | ~event["occupancystate"].isin(
            VACANT, OCCUPIED
        )

    metrics = {
        "outcome": F.when(events.isNull(), "corrupt")
        .when(F.size(events) == 0, "empty")
        .otherwise("ok"),
        "records": count_events(lambda event: event.isNotNull()),
        "missing_ids": count_events(lambda event: event["spaceid"].isNull()),
        "unreadable_times": count_events(
            lambda event: parse_timestamp(event["eventtime"]).isNull()
        ),
        "other_states": count_events(has_unexpected_state),
    }
    parsed_df = files_df.withColumn("events", pushdown_barrier(parse_response("body")))
    return parsed_df.withColumns(metrics).drop("body", "events")


def profile_response_fields(polls_df: DataFrame) -> DataFrame:
    """Return counts and first/last seen times for each top-level field and JSON type in valid responses."""
    json_objects = F.explode(parse_object_array("body", "MAP<STRING, VARIANT>"))
    per_poll_df = (
        polls_df.where(was_answered())
        .select("poll_id", "polled_at", json_objects.alias("object"))
        .select("poll_id", "polled_at", F.explode("object").alias("field", "value"))
        .groupBy("field", json_type("value").alias("json_type"), "poll_id", "polled_at")
        .count()
    )
    return per_poll_df.groupBy("field", "json_type").agg(
        F.sum("count").alias("records"),
        F.count("*").alias("polls"),
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
        F.col("field").isin(*EVENT_FIELDS).alias("declared"),
    )


def count_poll_outcomes(polls_df: DataFrame) -> DataFrame:
    """Count valid (``sound``), failed and malformed polls per UTC hour."""
    return (
        classify_polls(polls_df)
        .groupBy(period_start("polled_at", HOUR).alias("hour_start"))
        .pivot("outcome", ["sound", "failed", "malformed"])
        .count()
        .fillna(0)
    )
