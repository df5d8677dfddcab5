"""Forecast one week of hourly occupancy for each block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import clamp
from kerbline.learning.effects import EffectsModel, Grouping, with_calendar
from kerbline.learning.holdout import BacktestResult, in_held_out_week, score_backtest
from kerbline.sources.scratch import materialize

_GROUPINGS = [
    Grouping(["hour", "weekend"], prior_rows=20),
    Grouping(["blockface", "day_part", "weekend"], prior_rows=4),
    Grouping(["blockface", "hour"], prior_rows=15),
]


def backtest_forecast(hourly_df: DataFrame, cutoff: Column) -> BacktestResult:
    """Fit citywide and per-block seasonality on data before ``cutoff`` and forecast the following week.

    Blocks without training data fall back to citywide seasonality. The baseline predicts each block's mean.
    """
    features_df = with_calendar(
        materialize(hourly_df.select("blockface", "hour_start", "occupancy_rate")),
        "hour_start",
    )
    train_df = features_df.where(F.col("hour_start") < cutoff)
    model = EffectsModel.fit(train_df, "occupancy_rate", _GROUPINGS, default=0.5)

    output_cols = ["blockface", "hour_start", "occupancy_rate", "forecast_rate"]
    block_means_df = train_df.groupBy("blockface").agg(
        F.avg("occupancy_rate").alias("block_mean")
    )
    predictions_df = materialize(
        model.predict(features_df.where(in_held_out_week("hour_start", cutoff)))
        .withColumn("forecast_rate", clamp("prediction", 0.0, 1.0))
        .join(block_means_df, "blockface", "left")
        .select(
            *output_cols,
            F.coalesce("block_mean", F.lit(model.mean)).alias("block_mean"),
        )
    )

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("occupancy_rate"), 2)))

    return score_backtest(
        predictions_df,
        output_cols,
        "forecast root mean squared error",
        rmse("forecast_rate"),
        rmse("block_mean"),
    )
