"""Batch answering of free-text parking questions, using the assistant's JSON reply format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.assistant.arguments import ARGUMENTS, with_arguments
from kerbline.assistant.mentions import (
    SEARCH_NEAR,
    SEARCH_STREET,
    build_gazetteer,
    with_mentions,
)
from kerbline.defaults import DEFAULT_LIMIT, DEFAULT_STREET_LIST_LIMIT
from kerbline.functions.json_text import to_document
from kerbline.learning.routing import Router
from kerbline.operators.skew import join_dimension
from kerbline.search.geocoding import get_local_places
from kerbline.search.near import answer_requests, resolve_requests
from kerbline.search.spots import get_max_limit
from kerbline.search.street import answer_street_requests, list_streets
from kerbline.sources.scratch import materialize

LIST_STREETS = "list_streets"
NO_TOOL = "none"

_TOOL_CALL_COLUMNS = ["tool", "location", *ARGUMENTS]


def answer_questions(
    questions: DataFrame,
    router: Router,
    places: DataFrame,
    inventory: DataFrame,
    spots: DataFrame,
) -> DataFrame:
    """Add the selected tool call, ``spot_count`` and a JSON ``reply`` to rows with a ``question``.

    A tool call consists of ``tool``, ``location``, ``status``, ``max_results`` and ``radius_meters``. If a
    question mentions a known address or street, ``spots`` is searched at that location. The router classifies
    the remaining questions as a street listing, a search for an unknown place, or no tool call.
    Questions and tool calls are deduplicated, so each is processed only once.
    """
    places = materialize(places)
    distinct_questions = materialize(questions.select("question").dropna().distinct())
    mentions = with_mentions(
        distinct_questions, build_gazetteer(get_local_places(places), inventory)
    )
    routed = mentions.join(router.route(distinct_questions), "question").withColumn(
        "tool", F.coalesce("tool", "predicted_tool")
    )
    default_limit = F.when(
        F.col("tool") == LIST_STREETS, DEFAULT_STREET_LIST_LIMIT
    ).otherwise(DEFAULT_LIMIT)
    parsed = materialize(
        with_arguments(routed, default_limit).select("question", *_TOOL_CALL_COLUMNS)
    )
    results = _run_searches(
        parsed.select(*_TOOL_CALL_COLUMNS).dropna().distinct(), places, spots
    )

    calls = join_dimension(questions, parsed, ["question"]).fillna({"tool": NO_TOOL})
    calls = join_dimension(calls, _list_streets(parsed, spots), ["tool", "max_results"])
    answered = join_dimension(calls, results, _TOOL_CALL_COLUMNS).withColumn(
        "spots", F.coalesce("spots", F.array())
    )
    reply = to_document(
        F.struct(_build_reply_message().alias("insightful_response"), "spots")
    )
    return answered.select(
        *questions.columns,
        *_TOOL_CALL_COLUMNS,
        F.size("spots").alias("spot_count"),
        reply.alias("reply"),
    )


def _run_searches(calls: DataFrame, places: DataFrame, spots: DataFrame) -> DataFrame:
    """Return the ranked ``spots`` and the ``nearest`` distance for each tool call that has results."""

    def build_requests(tool: str, id_column: str, location_column: str) -> DataFrame:
        tool_calls = calls.where(F.col("tool") == tool)
        return tool_calls.select(
            F.struct(*_TOOL_CALL_COLUMNS).alias(id_column),
            F.col("location").alias(location_column),
            *ARGUMENTS,
        )

    nearby = answer_requests(
        resolve_requests(build_requests(SEARCH_NEAR, "request_id", "address"), places),
        spots,
    )
    on_street = answer_street_requests(
        build_requests(SEARCH_STREET, "search_id", "street_name"), spots
    )
    matches = nearby.unionByName(
        on_street.withColumnRenamed("search_id", "request_id"), allowMissingColumns=True
    )
    # No source table contains prices, so the rate is left null.
    spot = F.struct(
        F.col("spaceid").alias("id"),
        "lat",
        "lng",
        F.lit(None).cast("string").alias("rate"),
        "address",
    )
    sorted_spots = F.array_sort(F.collect_list(F.struct("rank", spot.alias("spot"))))[
        "spot"
    ]
    results = matches.groupBy("request_id").agg(
        sorted_spots.alias("spots"), F.min("distance_meters").alias("nearest")
    )
    return materialize(results.select("request_id.*", "spots", "nearest"))


def _list_streets(calls: DataFrame, spots: DataFrame) -> DataFrame:
    """For each requested street listing limit, return up to that many comma-separated block labels as ``streets``."""
    limits = calls.where(
        (F.col("tool") == LIST_STREETS) & (F.col("max_results") > 0)
    ).select("tool", "max_results")
    labelled = spots.where(F.col("blockface") != "")
    max_rank = max(min(get_max_limit(limits), labelled.count()), 1)
    ranks = limits.distinct().withColumn(
        "rank", F.explode(F.sequence(F.lit(1), F.least("max_results", F.lit(max_rank))))
    )
    sorted_labels = F.array_sort(F.collect_list(F.struct("rank", "blockface")))[
        "blockface"
    ]
    grouped = ranks.join(list_streets(labelled, max_rank), "rank").groupBy(
        "tool", "max_results"
    )
    return materialize(grouped.agg(F.array_join(sorted_labels, ", ").alias("streets")))


def _build_reply_message() -> Column:
    tool = F.col("tool")
    count = F.size("spots")
    status = F.lower("status")
    location_text = F.concat(
        F.when(tool == SEARCH_NEAR, "near ").otherwise("on "), F.initcap("location")
    )
    space_noun = F.when(count == 1, "space").otherwise("spaces")
    summary_text = F.format_string(
        "I found %d %s %s %s.", count, status, space_noun, location_text
    )
    distance_text = F.concat(
        F.lit("The nearest is "),
        F.round("nearest").cast("int").cast("string"),
        F.lit(" m away."),
    )
    return (
        F.when(count > 0, F.concat_ws(" ", summary_text, distance_text))
        .when(
            F.col("location").isNotNull(),
            F.format_string("No space %s is %s right now.", location_text, status),
        )
        .when(
            F.col("streets").isNotNull(),
            F.format_string("I have sensors on blocks such as these: %s.", "streets"),
        )
        .when(tool == LIST_STREETS, "I have no streets to list.")
        .when(
            tool.isin(SEARCH_NEAR, SEARCH_STREET),
            "I could not find that place. Try adding 'St' or 'Ave'.",
        )
        .otherwise("Give me a street or an address and I will look for a vacant space.")
    )
