"""Additive regression on categorical features: a global mean plus one regularized effect per grouping.

There is a parameter for every block and hour, so model size grows with the number of blocks. The
coefficients are therefore stored as DataFrames, fitted with aggregations and applied with joins, whereas
a standard linear or tree model would have to fit in a single machine's memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import utc_hour, utc_weekday
from kerbline.operators.skew import join_dimension
from kerbline.sources.scratch import materialize


@dataclass(frozen=True)
class Grouping:
    """The group-by ``columns`` of an effect, which is shrunk toward zero by ``prior_rows`` pseudo-observations."""

    columns: Sequence[str]
    prior_rows: float


@dataclass(frozen=True)
class EffectsModel:
    mean: float
    effects: Sequence[tuple[Grouping, DataFrame]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target_col: str,
        groupings: Sequence[Grouping],
        default: float,
    ) -> EffectsModel:
        """Fit each grouping in turn to the residuals of the previous ones.

        ``train_df`` is scanned once and pre-aggregated by feature combination. If it is empty, the model
        predicts ``default``.
        """
        feature_cols = sorted(
            {column for grouping in groupings for column in grouping.columns}
        )
        agg_exprs = [
            F.count(target_col).alias("_rows"),
            F.sum(target_col).alias("_total"),
        ]
        totals_df = materialize(train_df.groupBy(*feature_cols).agg(*agg_exprs))
        mean = totals_df.agg(F.try_divide(F.sum("_total"), F.sum("_rows"))).first()[0]
        model = cls(default if mean is None else mean, [])
        for grouping in groupings:
            residual_sum = F.sum(F.col("_total") - F.col("_rows") * F.col("prediction"))
            effect = (residual_sum / (F.sum("_rows") + grouping.prior_rows)).alias(
                "_effect"
            )
            effects_df = materialize(
                model.predict(totals_df).groupBy(*grouping.columns).agg(effect)
            )
            model = cls(model.mean, [*model.effects, (grouping, effects_df)])
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Null and unseen categories contribute zero effect."""
        df = df.withColumn("prediction", F.lit(self.mean))
        for grouping, effects_df in self.effects:
            adjusted = F.col("prediction") + F.coalesce("_effect", F.lit(0.0))
            df = (
                join_dimension(df, effects_df, grouping.columns)
                .withColumn("prediction", adjusted)
                .drop("_effect")
            )
        return df


def with_calendar(df: DataFrame, time_col: str) -> DataFrame:
    """Add the UTC calendar features ``hour``, ``day_part`` (three-hour bucket), ``weekday`` and ``weekend``."""
    hour = utc_hour(time_col)
    weekday = utc_weekday(time_col)
    return df.withColumns(
        {
            "hour": hour,
            "day_part": F.floor(hour / 3),
            "weekday": weekday,
            "weekend": weekday >= 6,
        }
    )
