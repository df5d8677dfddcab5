"""Predict the probability that a space is vacant one hour after its known state, to cover gaps between polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.analytics.occupancy import MAX_HOLD_SECONDS
from kerbline.functions.columns import clamp
from kerbline.functions.times import HOUR, add_seconds, period_number
from kerbline.learning.effects import EffectsModel, Grouping, with_calendar
from kerbline.learning.holdout import BacktestResult, in_held_out_week, score_backtest
from kerbline.model.inventory import enrich_events
from kerbline.operators.timeline import Timeline
from kerbline.schemas import OCCUPIED, VACANT
from kerbline.sources.scratch import materialize

_GROUPINGS = [
    Grouping(["was_vacant", "day_part", "weekend"], prior_rows=5),
    Grouping(["blockface", "was_vacant", "day_part"], prior_rows=20),
]


def backtest_vacancy(
    timeline: Timeline, inventory: DataFrame, cutoff: Column
) -> BacktestResult:
    """Train on hourly state transitions before ``cutoff`` and evaluate on the following week.

    The persistence baseline predicts that the state is unchanged.
    """
    spans_df = materialize(
        enrich_events(
            _hour_spans(timeline),
            inventory.select("spaceid", "blockface"),
            timeline.is_hot,
        )
    )
    features_df = with_calendar(_hourly_transitions(spans_df), "target_time")
    train_df = features_df.where(F.col("target_time") < cutoff).withColumn(
        "outcome", F.col("is_vacant").cast("double")
    )
    model = EffectsModel.fit(train_df, "outcome", _GROUPINGS, default=0.5)

    columns = [
        "spaceid",
        "target_time",
        "was_vacant",
        "is_vacant",
        "vacancy_probability",
    ]
    predictions_df = model.predict(
        features_df.where(in_held_out_week("target_time", cutoff))
    )
    predictions_df = materialize(
        predictions_df.withColumn(
            "vacancy_probability", clamp("prediction", 0.0, 1.0)
        ).select(*columns)
    )

    def mse(prediction_col: str) -> Column:
        return F.avg(
            F.pow(
                F.col(prediction_col).cast("double")
                - F.col("is_vacant").cast("double"),
                2,
            )
        )

    return score_backtest(
        predictions_df,
        columns,
        "vacancy mean squared error",
        mse("vacancy_probability"),
        mse("was_vacant"),
    )


def _hour_spans(timeline: Timeline) -> DataFrame:
    """Return the events that determine a space's state at the hour boundaries in [``first_hour``, ``end_hour``).

    ``then_vacant`` is the state at ``end_hour``, or null if unknown.
    """

    def ceil_hour(timestamp: Column) -> Column:
        return period_number(F.timestamp_micros(F.unix_micros(timestamp) - 1), HOUR) + 1

    state = F.col("occupancystate")
    spans = (
        timeline.with_next(next_at="event_timestamp")
        .with_columns(
            first_hour=ceil_hour(F.col("event_timestamp")),
            end_hour=ceil_hour(
                F.least("next_at", add_seconds("event_timestamp", MAX_HOLD_SECONDS))
            ),
            vacant=state == VACANT,
        )
        .where(state.isin(VACANT, OCCUPIED) & (F.col("first_hour") < F.col("end_hour")))
        .with_next(next_hour="first_hour", next_vacant="vacant")
    )
    vacant_at_end = F.when(
        F.col("next_hour") == F.col("end_hour"), F.col("next_vacant")
    )
    return spans.rows.select(
        "spaceid",
        "first_hour",
        "end_hour",
        "vacant",
        vacant_at_end.alias("then_vacant"),
    )


def _hourly_transitions(spans_df: DataFrame) -> DataFrame:
    """Return one row per space and hour boundary where both the current and previous hour's states are known."""
    target_hour = F.col("target_hour")
    return (
        spans_df.withColumn(
            "target_hour", F.explode(F.sequence(F.col("first_hour") + 1, "end_hour"))
        )
        .select(
            "spaceid",
            "blockface",
            F.timestamp_seconds(target_hour * HOUR).alias("target_time"),
            F.col("vacant").alias("was_vacant"),
            F.when(target_hour < F.col("end_hour"), F.col("vacant"))
            .otherwise(F.col("then_vacant"))
            .alias("is_vacant"),
        )
        .where(F.col("is_vacant").isNotNull())
    )
