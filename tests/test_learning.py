"""Tests that the models outperform their baselines on the holdout week without data leakage."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.analytics.queries import hourly_block_occupancy, parking_stays
from kerbline.dataset import Dataset
from kerbline.learning.effects import EffectsModel, Grouping
from kerbline.learning.forecast import backtest_forecast
from kerbline.learning.holdout import cutoff_before_last_week
from kerbline.learning.rhythms import cluster_daily_profiles, daily_profiles
from kerbline.learning.routing import Router, backtest_routing
from kerbline.learning.stay_length import backtest_stay_length
from kerbline.learning.vacancy import backtest_vacancy
from kerbline.model.events import is_timed, build_report_timeline
from kerbline.sources.scratch import materialize
from tests.comparison import collect_rows, utc

HOUR, WEEK = timedelta(hours=1), timedelta(days=7)


@pytest.fixture(scope="module")
def data(spark, sample) -> Dataset:
    return Dataset(spark, sample)


@pytest.fixture(scope="module")
def cutoff(data):
    return cutoff_before_last_week(data.table("sensor_events"), "landed_at")


@pytest.fixture(scope="module")
def hourly(spark, sample):
    return materialize(hourly_block_occupancy(spark, sample))


def evaluate_timestamp(spark, column) -> datetime:
    return collect_rows(spark.range(1).select(column))[0][0]


def test_cutoff_is_one_week_before_last_utc_day(spark, foreign_zone):
    df = spark.createDataFrame(
        [(utc("2025-04-07T00:30"),), (utc("2025-01-01"),)], "at TIMESTAMP"
    )
    assert evaluate_timestamp(spark, cutoff_before_last_week(df, "at")) == datetime(
        2025, 3, 31
    )


def test_effects_model_applies_shrinkage_and_predicts_mean_for_unseen_categories(spark):
    train_df = spark.createDataFrame(
        [("a", 4.0), ("a", 4.0), ("b", 1.0), (None, 3.0)], "block STRING, y DOUBLE"
    )
    model = EffectsModel.fit(
        train_df, "y", [Grouping(["block"], prior_rows=2)], default=0.0
    )
    test_df = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "block STRING")
    assert [
        prediction for _, prediction in collect_rows(model.predict(test_df))
    ] == pytest.approx([3.5, 3 - 2 / 3, 3, 3])


def test_vacancy_model_beats_persistence_baseline(data, cutoff):
    result = backtest_vacancy(data.timeline(), data.inventory(), cutoff)
    previous, actual, probs = np.array(
        collect_rows(
            result.predictions, "was_vacant", "is_vacant", "vacancy_probability"
        )
    ).T
    assert len(probs) > 1_000 and ((probs >= 0) & (probs <= 1)).all()
    assert (result.model, result.baseline) == pytest.approx(
        (np.mean((probs - actual) ** 2), np.mean(previous != actual))
    )
    assert result.model <= 0.85 * result.baseline


def test_vacancy_is_predicted_for_all_consecutive_hours_with_known_state(
    spark, untidy_city, as_if_large
):
    data = Dataset(spark, untidy_city)
    start = datetime(2025, 3, 7)
    events = defaultdict(list)
    for spaceid, *event in collect_rows(
        data.history().where(is_timed()), "spaceid", "event_timestamp", "occupancystate"
    ):
        events[spaceid].append(event)

    def is_vacant(spaceid: str, ts: datetime) -> bool | None:
        index = bisect_right(events[spaceid], ts, key=lambda event: event[0])
        if index and ts - events[spaceid][index - 1][0] < 24 * HOUR:
            return {"VACANT": True, "OCCUPIED": False}.get(
                events[spaceid][index - 1][1]
            )
        return None

    hours = [start + hour * HOUR for hour in range(WEEK // HOUR)]
    pairs = [
        (spaceid, ts, is_vacant(spaceid, ts - HOUR), is_vacant(spaceid, ts))
        for spaceid in events
        for ts in hours
    ]
    predictions_df = backtest_vacancy(
        data.timeline(), data.inventory(), F.lit(utc(start.isoformat()))
    ).predictions
    assert collect_rows(predictions_df.drop("vacancy_probability")) == [
        pair for pair in pairs if None not in pair
    ]


def test_vacancy_prediction_ignores_events_in_hour_before_target(spark, untidy_city):
    data = Dataset(spark, untidy_city)
    start = F.lit(utc("2025-03-09"))
    mask_after = utc("2025-03-11")
    masked_state = F.when(F.col("event_timestamp") > mask_after, "OCCUPIED").otherwise(
        F.col("occupancystate")
    )

    def predict(reports_df) -> dict:
        predictions_df = backtest_vacancy(
            build_report_timeline(reports_df), data.inventory(), start
        ).predictions
        return {
            row[:2]: row[-1]
            for row in collect_rows(
                predictions_df.where(F.col("target_time") <= mask_after + HOUR)
            )
        }

    original = predict(data.reports())
    masked = predict(data.reports().withColumn("occupancystate", masked_state))
    assert len(original) > 500 and {
        key: masked[key] for key in original
    } == pytest.approx(original)


def test_forecast_beats_block_mean_baseline_without_leakage(spark, hourly, cutoff):
    result = backtest_forecast(hourly, cutoff)
    start = evaluate_timestamp(spark, cutoff)
    hourly_rows = collect_rows(hourly, "blockface", "hour_start", "occupancy_rate")
    holdout_rows = [row for row in hourly_rows if start <= row[1] < start + WEEK]
    assert collect_rows(result.predictions.drop("forecast_rate")) == holdout_rows
    assert result.rows > 5_000 and result.model <= 0.9 * result.baseline

    train_rate = F.when(F.col("hour_start") < cutoff, F.col("occupancy_rate"))
    masked_df = hourly.withColumn("occupancy_rate", train_rate.otherwise(0))
    actual_df = backtest_forecast(masked_df, cutoff).predictions
    assert collect_rows(actual_df, "forecast_rate") == pytest.approx(
        np.array(collect_rows(result.predictions, "forecast_rate"))
    )


def test_stay_length_model_beats_median_baseline_without_leakage(spark, data, cutoff):
    stays_df = materialize(parking_stays(spark, data.folder))
    result = backtest_stay_length(stays_df, data.inventory(), cutoff)
    assert (
        result.rows
        == stays_df.where(
            (F.col("started_at") >= cutoff) & F.col("ended_at").isNotNull()
        ).count()
    )
    assert result.rows > 5_000 and result.model <= 0.85 * result.baseline

    masked_df = stays_df.withColumn(
        "stay_seconds",
        F.when(F.col("ended_at") < cutoff, F.col("stay_seconds")).otherwise(1.0),
    )
    actual_df = backtest_stay_length(masked_df, data.inventory(), cutoff).predictions
    expected = np.array(collect_rows(result.predictions, "predicted_seconds"))
    assert (
        collect_rows(actual_df, "predicted_seconds") == pytest.approx(expected)
        and (expected >= 0).all()
    )


def test_forecast_generalizes_daily_seasonality_to_unseen_block(spark):
    start = utc("2025-03-03")
    hours = [start + hour * HOUR for hour in range(4 * WEEK // HOUR + 1)]
    rows = [
        (block, ts, float(9 <= ts.hour < 18))
        for block in ("1 MAIN ST", " ", "É")
        for ts in hours
    ]
    rows.append(("NEW", start + 3 * WEEK + 10 * HOUR, 1.0))
    hourly_df = spark.createDataFrame(
        rows, "blockface STRING, hour_start TIMESTAMP, occupancy_rate DOUBLE"
    )
    result = backtest_forecast(hourly_df, F.lit(start + 3 * WEEK))
    assert (
        result.rows == 3 * (WEEK // HOUR) + 1 and result.model < 0.2 * result.baseline
    )
    assert result.predictions.where("blockface = 'NEW'").first()["forecast_rate"] > 0.7


def test_stay_length_is_learned_per_space_with_fallback_for_unseen_spaces(spark):
    start = utc("2025-03-03")
    lengths = {"short": 60.0, "": 0.5, "unlisted": 3_000.0}
    arrivals = [
        (spaceid, start + hour * HOUR, seconds)
        for spaceid, seconds in lengths.items()
        for hour in range(200)
    ]
    arrivals += [
        ("stranger", start + WEEK, 1.0),
        ("across the cutoff", start, 2 * WEEK.total_seconds()),
    ]
    rows = [
        (spaceid, ts, ts + timedelta(seconds=seconds), seconds)
        for spaceid, ts, seconds in arrivals
    ]
    schema = (
        "spaceid STRING, started_at TIMESTAMP, ended_at TIMESTAMP, stay_seconds DOUBLE"
    )
    stays_df = spark.createDataFrame(
        [*rows, ("still parked", start + WEEK, None, None)], schema
    )
    inventory_df = spark.createDataFrame(
        [("short", "1 MAIN ST"), ("", None)], "spaceid STRING, blockface STRING"
    )

    result = backtest_stay_length(stays_df, inventory_df, F.lit(start + WEEK))
    predicted = dict(collect_rows(result.predictions, "spaceid", "predicted_seconds"))
    assert 0.5 < predicted.pop("stranger") < 3_000 and predicted == pytest.approx(
        lengths, rel=0.1, abs=0.2
    )
    assert result.model < 0.1 * result.baseline


def test_daily_profiles_form_four_compact_clusters(hourly):
    result = cluster_daily_profiles(hourly)
    profiles = np.array(
        [profile for _, profile in collect_rows(daily_profiles(hourly))]
    )
    _, mean_rates, clusters, sq_distances = map(
        np.array, zip(*collect_rows(result.blocks))
    )
    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    sq_distance_matrix = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert centroids == pytest.approx(
        np.array([result.means[cluster_id] for cluster_id in range(4)])
    )
    assert mean_rates == pytest.approx(profiles.mean(axis=1))
    assert sq_distances == pytest.approx(
        sq_distance_matrix[np.arange(len(profiles)), clusters]
    )
    assert sq_distances.sum() <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert (sq_distance_matrix.argmin(axis=1) == clusters).mean() >= 0.95


@pytest.mark.parametrize("rates", [[0.5], [0.1] * 30 + [0.2, 0.2001, 0.9]])
def test_cluster_count_equals_distinct_profile_count_when_below_k(spark, rates):
    rows = [
        (str(n), utc(f"2025-03-03T{hour:02d}:00"), 1.0, rate)
        for n, rate in enumerate(rates)
        for hour in range(24)
    ]
    schema = "blockface STRING, hour_start TIMESTAMP, observed_seconds DOUBLE, occupied_seconds DOUBLE"
    partly_observed = ("partly", utc("2025-03-03"), 1.0, 0.7)
    blocks = collect_rows(
        cluster_daily_profiles(
            spark.createDataFrame([*rows, partly_observed], schema)
        ).blocks,
        "cluster_no",
    )
    assert (len(blocks), len(set(blocks))) == (len(rates), len(set(rates)))


def test_routing_is_accurate_and_case_insensitive_without_label_leakage(data):
    replies_df = data.table("chat_replies")
    cutoff = cutoff_before_last_week(replies_df, "replied_at")
    result = backtest_routing(replies_df, cutoff)
    assert result.model >= 0.85 > result.baseline

    is_holdout = F.col("replied_at") >= cutoff
    uppercased_question = F.when(is_holdout, F.upper("question")).otherwise(
        F.col("question")
    )
    masked_df = replies_df.withColumns(
        {"question": uppercased_question, "tool": F.when(~is_holdout, F.col("tool"))}
    )
    columns = ["reply_id", "predicted_tool"]
    assert collect_rows(
        backtest_routing(masked_df, cutoff).predictions, *columns
    ) == collect_rows(result.predictions, *columns)


def test_routing_skips_null_questions_and_labels(spark):
    # Synthetic chat data.
    train_rows = [
        ("near 12 Elm St", "search_near"),
        ("on Elm St", "search_street"),
        (None, "lost"),
        ("hi", None),
    ] * 3
    test_rows = [
        ("NEAR 7 Oak Ave 🚗", "search_near"),
        ("on oak ave", "search_street"),
        ("", None),
        (None, "search_near"),
    ]
    rows = [(utc("2025-03-03"), *row) for row in train_rows] + [
        (utc("2025-03-10"), *row) for row in test_rows
    ]
    schema = "reply_id BIGINT, replied_at TIMESTAMP, question STRING, tool STRING"
    replies_df = spark.createDataFrame(
        [(reply_id, *row) for reply_id, row in enumerate(rows)], schema
    )
    result = backtest_routing(replies_df, F.lit(utc("2025-03-10")))
    assert (result.rows, result.model, result.baseline) == (3, 1.0, 0.5)
    assert set(collect_rows(result.predictions, "predicted_tool")) == {
        ("search_near",),
        ("search_street",),
    }


@pytest.mark.parametrize("tool", [None, "none"])
def test_router_predicts_constant_with_at_most_one_label(spark, tool):
    # Synthetic chat data.
    replies_df = spark.createDataFrame([("hi", tool)], "question STRING, tool STRING")
    assert collect_rows(Router.fit(replies_df).route(replies_df), "predicted_tool") == [
        (tool,)
    ]


def test_router_supports_high_cardinality_labels(spark):
    topics = [first + second for first in "abcdefghij" for second in "klmnopqrstuvwxy"]
    replies_df = spark.createDataFrame(
        [(f"made-up text on {topic}", topic) for topic in topics], ["question", "tool"]
    )
    assert collect_rows(
        Router.fit(replies_df).route(replies_df), "tool", "predicted_tool"
    ) == list(zip(topics, topics))
