"""Train a classifier on logged chat exchanges to route free-text questions to a search tool."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.learning.holdout import BacktestResult, score_backtest
from kerbline.operators.ranking import first_per_key
from kerbline.operators.skew import join_dimension
from kerbline.sources.scratch import materialize

# Additive smoothing pseudocount and assumed vocabulary size.
_SMOOTHING, _VOCABULARY = 0.05, 2**14


@dataclass(frozen=True)
class Router:
    """Naive Bayes classifier over a question's unigrams and bigrams, for any number of labels.

    ``weights`` has one row per observed ``tool`` and ``term`` pair, so scoring is done with a join.
    A question is routed to the most likely tool that shares a term with it, or to ``fallback`` if none does.
    """

    weights: DataFrame
    fallback: str | None

    @classmethod
    def fit(cls, exchanges_df: DataFrame) -> Router:
        """Train on the rows where both ``question`` and ``tool`` are non-null."""
        labelled_df = _with_terms(exchanges_df.select("question", "tool").dropna())
        unseen_log_prob = F.log(
            _SMOOTHING / (F.sum(F.size("terms")) + _SMOOTHING * _VOCABULARY)
        )
        tool_stats_df = materialize(
            labelled_df.groupBy("tool").agg(
                F.count("*").alias("exchanges"), unseen_log_prob.alias("unseen")
            )
        )
        term_weight = F.log1p(F.count("*") / _SMOOTHING).alias("gain")
        weights_df = (
            labelled_df.select("tool", F.explode("terms").alias("term"))
            .groupBy("tool", "term")
            .agg(term_weight)
        )
        most_frequent = tool_stats_df.orderBy(F.desc("exchanges"), "tool").first()
        return cls(
            materialize(join_dimension(weights_df, tool_stats_df, ["tool"])),
            most_frequent and most_frequent["tool"],
        )

    def route(self, questions_df: DataFrame) -> DataFrame:
        """Add ``predicted_tool`` to rows with a non-null ``question``, using only the question text."""
        # Use a hash as the join key to avoid duplicating the question text for every exploded term.
        keyed_df = questions_df.withColumn("_key", F.sha2("question", 256))
        tokenized_df = _with_terms(keyed_df.select("_key", "question").distinct())
        terms_df = tokenized_df.select(
            "_key", F.size("terms").alias("n_terms"), F.explode("terms").alias("term")
        )
        joint_log_prob = F.max(
            F.log("exchanges") + F.col("n_terms") * F.col("unseen")
        ) + F.sum("gain")
        candidates = join_dimension(terms_df, self.weights, ["term"], "inner").groupBy(
            "_key", F.col("tool").alias("predicted_tool")
        )
        top_tool_df = first_per_key(
            candidates.agg(joint_log_prob.alias("score")),
            ["_key"],
            -F.round("score", 6),
            "predicted_tool",
        )
        prediction = F.coalesce("predicted_tool", self.most_frequent_tool())
        return join_dimension(keyed_df, top_tool_df, ["_key"]).select(
            *questions_df.columns, prediction.alias("predicted_tool")
        )

    def most_frequent_tool(self) -> Column:
        return F.lit(self.fallback).cast("string")


def backtest_routing(exchanges_df: DataFrame, cutoff: Column) -> BacktestResult:
    """Train on the exchanges before ``cutoff`` and evaluate routing on those at or after it.

    The baseline always predicts the most frequent tool.
    """
    router = Router.fit(exchanges_df.where(F.col("replied_at") < cutoff))
    holdout_df = exchanges_df.where(
        (F.col("replied_at") >= cutoff) & F.col("question").isNotNull()
    )
    output_cols = ["reply_id", "tool", "predicted_tool"]

    def accuracy(prediction: Column) -> Column:
        return F.avg(
            F.when(
                F.col("tool").isNotNull(),
                prediction.eqNullSafe(F.col("tool")).cast("double"),
            )
        )

    predictions_df = materialize(router.route(holdout_df).select(*output_cols))
    model_accuracy = accuracy(F.col("predicted_tool"))
    baseline_accuracy = accuracy(router.most_frequent_tool())
    return score_backtest(
        predictions_df,
        output_cols,
        "routing accuracy",
        model_accuracy,
        baseline_accuracy,
    )


def _with_terms(questions_df: DataFrame) -> DataFrame:
    """Add unigram and bigram ``terms``. All numbers map to one token, as only the presence of a house number matters."""
    normalized = F.regexp_replace(F.lower("question"), r"\d+", "0")
    tokens = F.col("_words")
    bigrams = F.transform(
        tokens, lambda token, index: F.concat_ws(" ", token, F.get(tokens, index + 1))
    )
    tokenized_df = questions_df.withColumn(
        "_words", F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}']+"), 0)
    )
    return tokenized_df.withColumn("terms", F.array_union(tokens, bigrams))
