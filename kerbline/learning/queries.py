"""Train and evaluate the models on a :class:`~kerbline.dataset.Dataset`, logging their scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from kerbline.analytics.queries import hourly_block_occupancy, parking_stays
from kerbline.dataset import Dataset
from kerbline.learning.forecast import backtest_forecast
from kerbline.learning.holdout import cutoff_before_last_week
from kerbline.learning.rhythms import cluster_daily_profiles
from kerbline.learning.routing import backtest_routing
from kerbline.learning.stay_length import backtest_stay_length
from kerbline.learning.vacancy import backtest_vacancy


def predict_space_vacancy(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each space is vacant an hour after its known state, for the holdout week."""
    data = Dataset(spark, folder)
    return backtest_vacancy(
        data.timeline(), data.inventory(), _holdout_cutoff(data)
    ).predictions


def forecast_block_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each block's forecast and actual hourly occupancy for the holdout week."""
    return backtest_forecast(
        hourly_block_occupancy(spark, folder), _holdout_cutoff(Dataset(spark, folder))
    ).predictions


def predict_stay_length(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted and actual duration of each stay in the holdout set."""
    data = Dataset(spark, folder)
    return backtest_stay_length(
        parking_stays(spark, folder), data.inventory(), _holdout_cutoff(data)
    ).predictions


def cluster_block_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Group blocks into four clusters by daily occupancy profile."""
    return cluster_daily_profiles(hourly_block_occupancy(spark, folder)).blocks


def route_questions_to_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted and logged search tool for each question in the holdout set."""
    exchanges_df = Dataset(spark, folder).table("chat_replies")
    return backtest_routing(
        exchanges_df, cutoff_before_last_week(exchanges_df, "replied_at")
    ).predictions


def _holdout_cutoff(data: Dataset) -> Column:
    return cutoff_before_last_week(data.table("sensor_events"), "landed_at")
