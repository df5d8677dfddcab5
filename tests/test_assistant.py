"""Test batch question answering. All questions and chat logs in this file are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from kerbline.assistant.answers import answer_questions
from kerbline.assistant.arguments import ARGUMENTS, with_arguments
from kerbline.assistant.queries import answer_chat_questions
from kerbline.assistant.replies import parse_replies
from kerbline.dataset import Dataset
from kerbline.learning.routing import Router
from kerbline.search.geocoding import select_best_candidates, geocode
from kerbline.search.spots import current_spots
from tests.comparison import collect_rows

LOGGED_TOOL_CALLS = [
    ("parking near 12 Some St", "search_near"),
    ("anything free on Some Ave", "search_street"),
    ("which streets do you cover", "list_streets"),
    ("hello there", "none"),
]


def test_parses_explicit_arguments_and_defaults_missing_ones(spark):
    expected = {
        "3 free spots within 250m of 12 Elm St": ("VACANT", 3, 250),
        "which spaces are TAKEN within 0.5 miles?": ("OCCUPIED", 5, 805),
        "one that is not occupied, within 2 km": ("VACANT", 5, 2_000),
        "anything within a short walk of 500 Main St?": ("VACANT", 5, 500),
        "closest spot to 12 Elm St, or 99999999999 spaces": (
            "VACANT",
            99_999_999_999,
            500,
        ),
        "1,200 spots within 10000 m": ("VACANT", 1_200, 10_000),
        "Three\tspots within 1,500 m, not 7 spots": ("VACANT", 3, 1_500),
        "sixteen open spaces within two km": ("VACANT", 16, 2_000),
        f"{'9' * 30} spots within {'9' * 400} miles": ("VACANT", 2**63 - 1, 2**63 - 1),
        "someone spots 2.5 spaces": ("VACANT", 5, 500),
        "at 12 Elm St spaces are rare": ("VACANT", 5, 500),
    }
    questions = with_arguments(
        spark.createDataFrame([(question,) for question in expected], "question STRING")
    )
    assert {
        question: tuple(arguments)
        for question, *arguments in collect_rows(questions, "question", *ARGUMENTS)
    } == expected


def test_routes_and_answers_each_question(spark):
    def create_df(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    inventory = create_df(
        "spaceid STRING, blockface STRING, latitude DOUBLE, longitude DOUBLE",
        ("far", "100 N HALVERTON AVE", 34.053, -118.251),
        ("near", "100 N HALVERTON AVE", 34.0501, -118.251),
        ("taken", "7 O'DÍA WAY", 34.05, -118.251),
    )
    state = create_df(
        "spaceid STRING, occupancystate STRING",
        ("far", "VACANT"),
        ("near", "VACANT"),
        ("taken", "OCCUPIED"),
    )
    places = create_df(
        "place STRING, lat DOUBLE, lon DOUBLE",
        ("120 N HALVERTON AVE, LOS ANGELES, CA", 34.05, -118.251),
    )
    expected = {
        "Parking near 120 N Halverton Ave? 🚗": ("search_near", ["near", "far"]),
        "near 120 n halvertn ave, within 100 m": ("search_near", ["near"]),
        "what is taken around 120 N Halverton": ("search_near", ["taken"]),
        "floor 3 is full, " * 2_000
        + "so near 120 N Halverton Ave": ("search_near", ["near", "far"]),
        "1 spot on Halverton please": ("search_street", ["far"]),
        "anything free on o'día way": ("search_street", []),
        "parking near 99 Nowhere St": ("search_near", []),
        "which streets?": ("list_streets", []),
        "which 1 streets?": ("list_streets", []),
        "which 99999999999 streets?": ("list_streets", []),
        "99999999999 spots within 99999999999 m of 120 N Halverton Ave": (
            "search_near",
            ["near", "far"],
        ),
        "hello": ("none", []),
        None: ("none", []),
    }
    questions = create_df("question STRING", *[(question,) for question in expected])
    router = Router.fit(create_df("question STRING, tool STRING", *LOGGED_TOOL_CALLS))
    answers = answer_questions(
        questions, router, places, inventory, current_spots(state, inventory)
    ).collect()

    replies = {answer["question"]: json.loads(answer["reply"]) for answer in answers}
    spot_ids = {
        question: [spot["id"] for spot in reply["spots"]]
        for question, reply in replies.items()
    }
    actual = {
        row["question"]: (row["tool"], spot_ids[row["question"]]) for row in answers
    }
    assert actual == expected
    messages = {
        question: reply["insightful_response"] for question, reply in replies.items()
    }
    assert messages["near 120 n halvertn ave, within 100 m"].endswith(
        "Ave. The nearest is 11 m away."
    )
    assert "could not find" in messages["parking near 99 Nowhere St"]
    assert (
        "7 O'DÍA WAY"
        in messages["which streets?"]
        == messages["which 99999999999 streets?"]
    )
    assert messages["which 1 streets?"].endswith("these: 100 N HALVERTON AVE.")


def test_answers_are_consistent_with_chat_log(spark, sample):
    dataset = Dataset(spark, sample)
    answers = answer_chat_questions(spark, sample)
    logged_replies = dataset.table("chat_replies").select(
        "reply_id", "request_id", F.col("tool").alias("logged_tool")
    )
    geocoded_requests = geocode(
        dataset.table("address_requests"),
        select_best_candidates(dataset.table("gazetteer")),
    ).dropna(subset="lat")
    metrics_df = (
        parse_replies(
            answers.withColumnsRenamed({"reply": "text", "spot_count": "announced"})
        )
        .join(logged_replies, "reply_id")
        .join(geocoded_requests.select("request_id", "place"), "request_id", "left")
        .agg(
            F.count("*"),
            F.every(F.col("valid") & (F.col("spot_count") == F.col("announced"))),
            F.avg((F.col("tool") == F.col("logged_tool")).cast("int")),
            F.avg(
                F.when(
                    F.col("place").isNotNull(),
                    F.col("location").eqNullSafe(F.col("place")).cast("int"),
                )
            ),
        )
    )
    row_count, all_valid, tool_match_rate, place_match_rate = metrics_df.first()
    assert (row_count, all_valid) == (logged_replies.count(), True)
    assert tool_match_rate == pytest.approx(
        1, abs=0.1
    ) and place_match_rate == pytest.approx(1, abs=0.1)
