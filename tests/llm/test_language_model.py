from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.llm import language_model
from kerbline.llm.language_model import OCTAVES, fit_weights, score_documents
from tests.comparison import sort_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_DOCUMENT,
    generate_text,
    mutate_words,
    table,
    split_into_words,
)


class NgramCounts:
    """Reference n-gram counts, stored in plain dictionaries."""

    def __init__(self, texts, order: int) -> None:
        self.order = order
        self.ngrams = Counter(
            ngram[-n:]
            for text in texts
            for ngram in self.windows(text)
            for n in range(1, order + 1)
        )
        self.contexts = Counter()
        for ngram, count in self.ngrams.items():
            self.contexts[ngram[:-1]] += count

    def windows(self, text) -> list[tuple]:
        tokens = (
            ["start"] * (self.order - 1) + split_into_words(text, lower=True) + ["end"]
        )
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def event(self, ngram: tuple, vocab_size: int) -> tuple[int, list[float]]:
        bucket, estimates = 0, [1 / vocab_size]
        for n in range(1, self.order + 1):
            context_count = self.contexts[ngram[-n:-1]]
            estimates.append(self.ngrams[ngram[-n:]] / max(context_count, 1))
            bucket = (
                n * OCTAVES + context_count.bit_length() if context_count else bucket
            )
        return bucket, estimates


@pytest.fixture
def fitted(monkeypatch) -> list[np.ndarray]:
    """Capture the weights returned by each ``fit_weights`` call."""
    weights = []
    monkeypatch.setattr(
        language_model,
        "fit_weights",
        lambda *args: weights.append(fit_weights(*args)) or weights[-1],
    )
    return weights


@pytest.mark.parametrize(
    "order, block_words, long", [(3, 2000, []), (2, 1 << 16, [VERY_LONG_DOCUMENT])]
)
def test_scores_match_reference_implementation(spark, fitted, order, block_words, long):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *long,
        *(
            (seed, mutate_words(generate_text(seed % 90, 60), seed, 6))
            for seed in range(200)
        ),
    ]
    docs = table(spark, rows, ["role", "score", "block"])
    scored = collect_rows(
        score_documents(docs, F.col("doc_id").between(150, 1003), order, block_words)
    )
    held_out = [doc_id is not None and 150 <= doc_id <= 1003 for doc_id, _ in rows]
    counts = NgramCounts(
        [text for (_, text), is_held_out in zip(rows, held_out) if not is_held_out],
        order,
    )
    total_tokens = counts.contexts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts.ngrams) + 1
    expected = []
    for (doc_id, text), is_held_out in zip(rows, held_out):
        unigram_counts = [counts.ngrams[ngram[-1:]] for ngram in counts.windows(text)]
        unigram_score = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * vocab_size))
            for count in unigram_counts
        )
        events = (counts.event(ngram, vocab_size) for ngram in counts.windows(text))
        score = sum(
            math.log10(fitted[0][:, bucket] @ estimates) for bucket, estimates in events
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(unigram_counts),
                np.count_nonzero(unigram_counts),
                total_tokens,
                unigram_score,
                score,
            )
        )
    assert [row[:5] for row in scored] == [row[:5] for row in sort_rows(expected)]
    assert np.allclose(
        [row[5:] for row in scored],
        [row[5:] for row in sort_rows(expected)],
        rtol=1e-9,
        atol=0,
    )


def test_weights_match_likelihood_of_per_token_deleted_interpolation(spark, fitted):
    docs = table(
        spark,
        [
            (seed, mutate_words(generate_text(seed % 300, 60), seed, 6))
            for seed in range(500)
        ],
    )
    score_documents(docs, F.lit(False))
    folds = collect_rows(
        docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(10)).alias("fold"), "text")
    )
    counts = NgramCounts([text for fold, text in folds if fold], 3)
    vocab_size = len({word for _, text in folds for word in split_into_words(text)}) + 2
    events = [
        counts.event(ngram, vocab_size)
        for fold, text in folds
        if not fold
        for ngram in counts.windows(text)
    ]
    buckets = np.array([bucket for bucket, _ in events])
    estimates = np.array([probs for _, probs in events]).T
    exact_weights, unfitted_weights = (
        fit_weights(buckets, estimates, np.full(len(events), count)) for count in (1, 0)
    )
    actual_loglik, exact_loglik, unfitted_loglik = (
        np.log((weights[:, buckets] * estimates).sum(axis=0)).mean()
        for weights in (fitted[0], exact_weights, unfitted_weights)
    )
    assert (
        actual_loglik == pytest.approx(exact_loglik, abs=1e-3)
        and actual_loglik > unfitted_loglik + 0.05
    )


def test_expectation_maximisation_recovers_known_mixture():
    # Outcomes come from a mixture of a uniform distribution (weight 0.25) and a non-uniform one (weight 0.75).
    estimates = np.array([[0.25] * 4, [0.7, 0.3, 0, 0]])
    weights = fit_weights(
        np.full(4, OCTAVES + 5), estimates, 1e6 * np.array([0.25, 0.75]) @ estimates
    )
    assert weights[:, OCTAVES + 5] == pytest.approx([0.25, 0.75], abs=1e-3)
    assert weights[:, 0].tolist() == [1, 0] and np.allclose(weights.sum(axis=0), 1)


def test_empty_training_set_and_empty_input(spark):
    scored = score_documents(table(spark, [(1, "a b"), (2, None)]), F.lit(True))
    assert collect_rows(scored) == [(1, True, 3, 0, 0, 0, 0), (2, True, 1, 0, 0, 0, 0)]
    assert score_documents(table(spark, []), F.lit(False)).collect() == []
