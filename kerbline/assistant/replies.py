"""Parsing of stored assistant replies, each expected to be a JSON object with a message and a list of spots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.defaults import NO_SPOTS_MESSAGE
from kerbline.functions.columns import pushdown_barrier
from kerbline.functions.json_text import (
    json_type,
    parse_document,
    quote_numbers,
    strip_code_fence,
)
from kerbline.functions.text import text_or, to_number

# STRING fields accept any JSON value, so a type mismatch in these fields never invalidates a reply.
_MESSAGE = "insightful_response: STRING"
_SPOT = "id STRING, lat STRING, lng STRING, rate STRING, address STRING"


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each reply's ``text`` and add ``valid``, the displayed ``message``, ``spot_count`` and the map centre.

    A reply is valid if it is a single strict JSON object after stripping code fences. Malformed replies do not
    fail the job; they get nulls in the other added columns.
    """
    is_valid = F.col("_reply").isNotNull()
    first_spot = F.col("_first")
    parsed = _with_parsed_reply(replies, "insightful_response")
    parsed = parsed.withColumn(
        "_first", _parse_spot(F.get("_reply.spots", 0), F.lit(0))
    )
    columns = {
        "valid": is_valid,
        "message": F.when(
            is_valid, text_or("_reply.insightful_response", NO_SPOTS_MESSAGE)
        ),
        "spot_count": F.when(
            is_valid, F.coalesce(F.array_size("_reply.spots"), F.lit(0))
        ),
        "center_lat": to_number(first_spot["lat"]),
        "center_lng": to_number(first_spot["lng"]),
    }
    return parsed.withColumns(columns).select(*replies.columns, *columns)


def spot_markers(replies: DataFrame) -> DataFrame:
    """Explode each valid reply's spots into one map marker per element, with a 1-based ``position``."""
    passthrough_columns = [name for name in replies.columns if name != "text"]
    parsed = _with_parsed_reply(replies, "id", "rate", "address")
    exploded = parsed.select(
        *passthrough_columns,
        "_kinds",
        F.posexplode("_reply.spots").alias("_index", "_element"),
    )
    return exploded.withColumn(
        "_spot", _parse_spot(F.col("_element"), F.col("_index"))
    ).select(
        *passthrough_columns,
        (F.col("_index") + 1).alias("position"),
        F.col("_spot.id").alias("spot_id"),
        to_number("_spot.lat").alias("lat"),
        to_number("_spot.lng").alias("lng"),
        "_spot.rate",
        "_spot.address",
    )


def _with_parsed_reply(replies: DataFrame, *text_fields: str) -> DataFrame:
    """Add the parsed ``_reply`` (null if invalid). If ``spots`` is an array, its elements are kept as JSON text.

    In that form, a string containing a serialized object is indistinguishable from an object. For replies that may
    contain one, ``_kinds`` also holds the elements as variants, which preserve their JSON type. Numbers in
    ``text_fields`` keep their original formatting.
    """
    body = F.col("_body")
    full_reply = parse_document(body, f"STRUCT<{_MESSAGE}, spots: ARRAY<STRING>>")
    message_only = parse_document(body, f"STRUCT<{_MESSAGE}>").withField(
        "spots", F.lit(None).cast("array<string>")
    )
    may_have_quoted_object = body.contains('"{') | body.contains('"\\u007')
    return (
        replies.withColumn(
            "_body", quote_numbers(strip_code_fence("text"), text_fields)
        )
        .withColumn(
            "_reply",
            pushdown_barrier(
                F.when(body.startswith("{"), F.coalesce(full_reply, message_only))
            ),
        )
        .withColumn(
            "_kinds",
            F.when(
                may_have_quoted_object,
                F.from_json(body, "spots ARRAY<VARIANT>")["spots"],
            ),
        )
    )


def _parse_spot(element: Column, index: Column) -> Column:
    is_object = element.startswith("{") & (
        json_type(F.get("_kinds", index)) != "string"
    )
    return pushdown_barrier(F.when(is_object, F.from_json(element, _SPOT)))
