"""Holdout evaluation on the latest week of data, which is excluded from training."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import DAY, add_seconds, period_number

HELD_OUT_DAYS = 7

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    """Holdout predictions with model and baseline scores. Both scores are None if the holdout set is empty."""

    predictions: DataFrame
    measure: str
    rows: int
    model: float | None
    baseline: float | None


def cutoff_before_last_week(df: DataFrame, time_col: str) -> Column:
    """Return the train/test cutoff: the latest ``time_col`` truncated to the UTC day, minus seven days."""
    last_day = df.agg(period_number(F.max(time_col), DAY)).first()[0] or 0
    return F.timestamp_seconds(F.lit((last_day - HELD_OUT_DAYS) * DAY))


def in_held_out_week(time_col: str, cutoff: Column) -> Column:
    return (F.col(time_col) >= cutoff) & (
        F.col(time_col) < add_seconds(cutoff, HELD_OUT_DAYS * DAY)
    )


def score_backtest(
    df: DataFrame,
    output_cols: list[str],
    metric_name: str,
    model_metric: Column,
    baseline_metric: Column,
) -> BacktestResult:
    """Compute and log both aggregate metrics over the predictions in ``df``, keeping ``output_cols`` in the result."""
    result = BacktestResult(
        df.select(*output_cols),
        metric_name,
        *df.agg(F.count("*"), model_metric, baseline_metric).first(),
    )
    log.info(
        "%s on %d held-out rows: model %s, baseline %s",
        metric_name,
        result.rows,
        result.model,
        result.baseline,
    )
    return result
