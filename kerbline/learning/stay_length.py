"""Predict the parking duration of a newly arrived car."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import HOUR
from kerbline.learning.effects import EffectsModel, Grouping, with_calendar
from kerbline.learning.holdout import BacktestResult, score_backtest
from kerbline.model.inventory import enrich_events
from kerbline.sources.scratch import materialize

_GROUPINGS = [
    Grouping(["spaceid"], prior_rows=3),
    Grouping(["day_part"], prior_rows=20),
    Grouping(["blockface", "day_part"], prior_rows=12),
]


def backtest_stay_length(
    stays: DataFrame, inventory: DataFrame, cutoff: Column
) -> BacktestResult:
    """Train on stays that ended before ``cutoff`` and evaluate on completed stays that started at or after it.

    Durations are modelled on a log scale because they range from seconds to days. The baseline predicts
    the median training duration, approximated from a log-scale histogram with a bin width of 0.001.
    """
    completed_df = materialize(
        stays.where(F.col("ended_at").isNotNull()).drop("end_state")
    )
    features_df = with_calendar(
        enrich_events(completed_df, inventory.select("spaceid", "blockface")),
        "started_at",
    )
    is_training = F.col("ended_at") < cutoff
    log_seconds = F.log1p("stay_seconds")
    train_df = features_df.where(is_training).withColumn("log_seconds", log_seconds)
    model = EffectsModel.fit(
        train_df, "log_seconds", _GROUPINGS, default=math.log1p(HOUR)
    )
    histogram_df = (
        completed_df.where(is_training)
        .groupBy((F.rint(log_seconds * 1_000) / 1_000).alias("bin"))
        .count()
    )
    median = histogram_df.agg(
        F.expm1(F.percentile("bin", 0.5, F.col("count")))
    ).first()[0]

    columns = ["spaceid", "started_at", "stay_seconds", "predicted_seconds"]
    predicted_seconds = F.expm1(F.greatest("prediction", F.lit(0.0)))
    predictions_df = model.predict(features_df.where(F.col("started_at") >= cutoff))
    predictions_df = materialize(
        predictions_df.withColumn("predicted_seconds", predicted_seconds).select(
            *columns
        )
    )

    def mean_absolute_log_error(prediction: Column) -> Column:
        return F.avg(F.abs(F.log1p(prediction) - log_seconds))

    model_error = mean_absolute_log_error(F.col("predicted_seconds"))
    baseline_error = mean_absolute_log_error(F.lit(median))
    return score_backtest(
        predictions_df,
        columns,
        "stay length mean absolute log error",
        model_error,
        baseline_error,
    )
