"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of every
order. The weights are bucketed by the length of the longest context seen in training and the log2 of its count.
They are fitted by expectation-maximisation on a validation fold of 10% of the training documents, whose counts
are excluded during fitting and included for scoring.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.support.arrays import factorize, row_sums
from kerbline.llm.support.ngram_counts import (
    BLOCK_WORDS,
    COUNTED,
    SET_ASIDE,
    UNCOUNTED,
    Block,
    WordBlocks,
)
from kerbline.llm.support.storing import materialize_with_cleanup
from kerbline.llm.support.texts import Columns, ngram_hashes

_SCORES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "held_out": pa.bool_()}
    | dict.fromkeys(["n_tokens", "n_known", "train_tokens"], pa.int64())
    | dict.fromkeys(["base_score", "score"], pa.float64())
)

# Exclusive upper bound on the log2 bins used for counts and probabilities.
OCTAVES = 64

_FOLDS, _MAX_ORDER = 10, 4

# Prior strength, in tokens, for shrinking a bucket's weights towards the pooled weights for its context length.
_PRIOR_TOKENS = 8


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 3, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, and score the full ``text`` of every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The result has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (a unigram model with add-0.5 smoothing) and ``score``. Both scores are log10
    probabilities over the training vocabulary plus one out-of-vocabulary token. Counts are not pruned.

    A null text is treated as empty and has only the end token. Duplicate rows are each counted and scored, and
    null IDs are preserved. With no training rows, every token is out of vocabulary and scores are zero. Empty
    input produces empty output. Other columns are ignored.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {_MAX_ORDER}")
    is_validation = F.pmod(F.xxhash64("doc_id"), F.lit(_FOLDS)) == 0
    role = F.when(held_out, UNCOUNTED).when(is_validation, SET_ASIDE).otherwise(COUNTED)
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _score_corpus(WordBlocks(docs, role, True, block_words), order),
    )


def _score_corpus(corpus: WordBlocks, order: int) -> DataFrame:
    ngram_counts = [
        corpus.tally(partial(_hash_block_ngrams, order=length))
        for length in range(1, order + 1)
    ]
    vocab_size = ngram_counts[0].n_distinct() + 1
    train_totals = corpus.n_words[COUNTED], corpus.n_texts[COUNTED]
    n_tokens = train_totals[0] + corpus.n_words[SET_ASIDE]
    n_texts = train_totals[1] + corpus.n_texts[SET_ASIDE]

    def build_histogram(block: Block, counts: list[np.ndarray]) -> Columns:
        cells, estimates = _estimate_probabilities(
            block, counts, vocab_size, *train_totals
        )
        for estimate in estimates[1:]:
            cells = cells * OCTAVES + np.where(
                estimate > 0, 2 - np.frexp(estimate)[1], 0
            )
        cells, cell_indices = factorize(cells)
        return cells, *(
            np.bincount(cell_indices, values)
            for values in (np.ones(len(cell_indices)), *estimates)
        )

    # Group validation tokens into histogram cells by bucket and log2-binned estimates, and use each cell's mean.
    # Every token contributes, while the number of cells collected grows only logarithmically with corpus size.
    sum_cols = ["n", *(f"estimate{length}" for length in range(order + 1))]
    schema = pa.schema({"cell": pa.int64()} | dict.fromkeys(sum_cols, pa.float64()))
    histogram = (
        corpus.map(ngram_counts, schema, build_histogram, set_aside=True)
        .groupBy("cell")
        .sum(*sum_cols)
        .toArrow()
    )
    cells, cell_counts, *estimate_sums = (
        column.to_numpy() for column in histogram.sort_by("cell").columns
    )
    weights = fit_weights(
        cells // OCTAVES**order, np.array(estimate_sums) / cell_counts, cell_counts
    )

    def score_block(block: Block, counts: list[np.ndarray]) -> Columns:
        buckets, estimates = _estimate_probabilities(
            block, counts, vocab_size, n_tokens, n_texts
        )
        mixture_probs = sum(
            weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
        )
        unigram_probs = (counts[0] + 0.5) / (n_tokens + 0.5 * vocab_size)
        n_rows = len(block.doc_ids)
        token_counts = (
            np.diff(block.offsets),
            row_sums(counts[0] > 0, block.offsets),
            [n_tokens] * n_rows,
        )
        scores = (
            row_sums(np.log10(probs), block.offsets, np.float64)
            for probs in (unigram_probs, mixture_probs)
        )
        return block.doc_ids, [block.role == UNCOUNTED] * n_rows, *token_counts, *scores

    return corpus.map(ngram_counts, _SCORES_SCHEMA, score_block)


def _hash_block_ngrams(block: Block, order: int) -> np.ndarray:
    return ngram_hashes(block.words, block.offsets, order)


def _estimate_probabilities(
    block: Block, counts: list[np.ndarray], vocab_size: int, n_tokens: int, n_texts: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability under the uniform distribution and each n-gram order."""
    buckets = np.zeros(len(block.words), np.int64)
    estimates = [np.full(len(block.words), 1 / vocab_size)]
    context_counts = np.full(len(block.words), n_tokens)
    for length, count in enumerate(counts, 1):
        estimates.append(count / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0, length * OCTAVES + np.frexp(context_counts)[1], buckets
        )
        # Every n-gram except a text's last has a next token, so its count is that token's context count at order n + 1.
        context_counts = np.roll(count, 1)
        context_counts[block.offsets[:-1]] = n_texts
    return buckets, estimates


def fit_weights(
    buckets: np.ndarray, estimates: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit interpolation weights per order (rows) and bucket (columns) to maximise the held-out likelihood.

    Event ``i`` belongs to ``buckets[i]``, has probabilities ``estimates[:, i]`` and occurs ``counts[i]`` times.
    Orders with an unseen context get zero weight, so every mixture sums to one over the vocabulary.
    """
    order_mask = np.triu(np.ones((len(estimates), len(estimates))))
    pooled_weights = _fit_interpolation_weights(
        buckets // OCTAVES, estimates, counts, order_mask / order_mask.sum(axis=0)
    )
    return _fit_interpolation_weights(
        buckets, estimates, counts, np.repeat(pooled_weights, OCTAVES, axis=1)
    )


def _fit_interpolation_weights(
    groups: np.ndarray, estimates: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    weights, max_delta = prior, 1.0
    while max_delta > 1e-5:
        joint = weights[:, groups] * estimates
        expected_counts = [
            np.bincount(groups, soft_counts, prior.shape[1])
            for soft_counts in joint * (counts / joint.sum(axis=0))
        ]
        smoothed_counts = np.array(expected_counts) + _PRIOR_TOKENS * prior
        new_weights = smoothed_counts / smoothed_counts.sum(axis=0)
        weights, max_delta = new_weights, np.abs(new_weights - weights).max()
    return weights
