"""Queries over the assistant's logs in a :class:`~kerbline.dataset.Dataset`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.assistant.answers import answer_questions
from kerbline.assistant.arguments import extract_limit, extract_radius
from kerbline.assistant.grounding import ground_spots
from kerbline.assistant.mentions import with_named_place
from kerbline.assistant.replies import parse_replies, spot_markers
from kerbline.dataset import Dataset
from kerbline.learning.routing import Router
from kerbline.search.geocoding import select_best_candidates, get_local_places
from kerbline.search.spots import current_spots


def parse_chat_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored reply's validity, message, spot count and map centre."""
    return parse_replies(
        Dataset(spark, data_dir).table("chat_replies").select("reply_id", "text")
    ).drop("text")


def reply_spot_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one map marker per recommended spot."""
    return spot_markers(
        Dataset(spark, data_dir).table("chat_replies").select("reply_id", "text")
    )


def reply_spot_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each recommended spot matches a real meter and was vacant at reply time."""
    data = Dataset(spark, data_dir)
    return ground_spots(
        data.table("chat_replies"), data.table("sensor_events"), data.inventory()
    )


def extract_question_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the place, result limit and radius explicitly stated in each logged question."""
    data = Dataset(spark, data_dir)
    questions = data.table("chat_replies").select("reply_id", "question")
    places = get_local_places(select_best_candidates(data.table("gazetteer")))
    arguments = {"max_results": extract_limit(), "radius_meters": extract_radius()}
    return (
        with_named_place(questions, places, data.table("meter_inventory"))
        .withColumns(arguments)
        .drop("question")
    )


def answer_chat_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a new JSON reply for every logged question, based on current availability."""
    data = Dataset(spark, data_dir)
    chat_logs = data.table("chat_replies")
    inventory = data.inventory()
    places = select_best_candidates(data.table("gazetteer"))
    spots = current_spots(data.current_state(), inventory)
    return answer_questions(
        chat_logs.select("reply_id", "question"),
        Router.fit(chat_logs),
        places,
        inventory,
        spots,
    )
