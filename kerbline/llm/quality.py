"""Quality filtering using two heuristic rules and a likelihood ratio of hashed n-grams (Xie et al., 2023).

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets models the
trusted documents and another the raw corpus. A document's score is the natural log of their ratio, averaged
over its n-grams: about zero for typical text, and strongly negative for text unlike the trusted documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.support.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    row_indices,
    concat_ranges,
    row_sums,
)
from kerbline.llm.support.texts import (
    Columns,
    is_white_space,
    lower_ascii,
    map_batches,
    apply_text_udf,
    ngram_hashes,
    find_runs,
    slice_batches,
    span_hashes,
    text_bytes,
    with_fields,
)

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        pa.int64(),
    )
    | {"score": pa.float64()}
)
_BUCKET_COUNTS_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "raw": pa.int64(), "target": pa.int64()}
)

# Character class of each byte: 0 for whitespace, 1 for word characters, 2 for punctuation.
_TERM_KINDS = np.array(
    [
        (
            0
            if bytes([byte]).isspace()
            else 1 if byte >= 0x80 or chr(byte).isalnum() else 2
        )
        for byte in range(256)
    ],
    np.uint8,
)


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 1 << 14,
    max_trusted: int = 200_000,
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in trusted documents to its probability in all ``docs``.

    ``trusted`` lists the ``doc_id`` of high-quality documents. The target distribution is fitted on at most
    ``max_trusted`` of them, those with the smallest hashes, which bounds the size of the only broadcast. Raw counts
    cover every row, including duplicates. The target is smoothed towards the raw corpus, so with no trusted
    documents all ratios are one. Null and duplicate ids in ``trusted`` have no effect.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        raw, target = np.zeros((2, buckets), np.int64)
        for batch in slice_batches(batches, "text"):
            features, offsets = _hashed_features(*text_bytes(batch["text"]), buckets)
            is_trusted = np.repeat(
                batch["trusted"].is_valid().to_numpy(zero_copy_only=False),
                np.diff(offsets),
            )
            raw += np.bincount(features, minlength=buckets)
            target += np.bincount(features[is_trusted], minlength=buckets)
        used_buckets = np.flatnonzero(raw)
        yield used_buckets, raw[used_buckets], target[used_buckets]

    sample = (
        trusted.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_trusted)
    )
    trusted_flags = F.broadcast(sample.withColumn("trusted", F.lit(True)))
    flagged_docs = docs.select("doc_id", "text").join(trusted_flags, "doc_id", "left")
    totals = (
        map_batches(flagged_docs, _BUCKET_COUNTS_SCHEMA, count_features)
        .groupBy("bucket")
        .sum("raw", "target")
        .toArrow()
    )
    used_buckets, *counts = (column.to_numpy() for column in totals.columns)
    raw, target = (np.bincount(used_buckets, count, buckets) for count in counts)
    raw_probs = (raw + 1) / (raw.sum() + buckets)
    target_probs = (target + buckets * raw_probs) / (target.sum() + buckets)
    return np.log(target_probs / raw_probs)


def evaluate_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_score: float = -0.35,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics over each row's full ``text``, and a ``kept`` flag. Requires no shuffle.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols`` (characters in ``SYMBOLS``), ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words`` (words in a trigram that occurs more than once) and ``score``.
    ``base_failed`` flags texts that are too short or too repetitive. A document is kept if it passes those
    rules and scores at least ``min_score``; values exactly at a threshold pass.

    Null or blank text gets zero for every metric and is rejected. Duplicate rows get the same result, and
    empty input returns an empty result. Other columns pass through, nulls included, unless they share a
    name with an output column, in which case they are overwritten.
    """

    def compute_metrics(texts: pa.Array) -> Columns:
        data, offsets = text_bytes(texts)
        features, feature_offsets = _hashed_features(data, offsets, len(log_ratios))
        score = row_sums(
            log_ratios[features], feature_offsets, np.float64
        ) / np.maximum(np.diff(feature_offsets), 1)
        return [*_compute_base_metrics(data, offsets), score]

    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return (
        with_fields(
            docs,
            apply_text_udf(F.col("text"), _METRICS_SCHEMA, compute_metrics),
            _METRICS_SCHEMA.names,
        )
        .withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
    )


def _hashed_features(
    data: np.ndarray, offsets: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of the unigram and bigram ending at each word or punctuation run, and per-text offsets."""
    starts, ends, term_offsets = find_runs(_TERM_KINDS.take(data), offsets)
    terms = span_hashes(lower_ascii(data), starts, ends)
    hashes = np.column_stack([terms, ngram_hashes(terms, term_offsets, 2)]).ravel()
    return ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64), 2 * term_offsets


def _compute_base_metrics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    starts, ends, word_offsets = find_runs(~is_white_space(data), offsets)
    word_chars = row_sums(ends - starts, word_offsets) - count_per_text(
        data & 0xC0 == 0x80
    )
    n_symbols = count_per_text(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )
    n_repeat_words = _count_repeated_words(
        span_hashes(data, starts, ends), word_offsets
    )
    return [
        np.diff(word_offsets),
        word_chars,
        n_symbols,
        _count_duplicate_lines(data, offsets, starts),
        n_repeat_words,
    ]


def _count_duplicate_lines(
    data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
) -> np.ndarray:
    starts, ends, line_offsets = find_runs(data != ord("\n"), offsets)
    is_duplicate = np.searchsorted(word_starts, starts) < np.searchsorted(
        word_starts, ends
    )
    is_duplicate[
        np.unique(
            _salt_hashes_by_text(span_hashes(data, starts, ends), line_offsets),
            return_index=True,
        )[1]
    ] = False
    return row_sums(is_duplicate, line_offsets)


def _count_repeated_words(words: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    trigram_ends = np.flatnonzero(concat_ranges(0, np.diff(word_offsets)) >= 2)
    _, trigram_ids = factorize(
        _salt_hashes_by_text(ngram_hashes(words, word_offsets, 3), word_offsets)[
            trigram_ends
        ]
    )
    repeated_ends = trigram_ends[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeated_ends[:, None] - np.arange(3)] = True
    return row_sums(is_repeated, word_offsets)


def _salt_hashes_by_text(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Salt hashes with their text's row index, so that equal values match only within the same text."""
    return hashes ^ row_indices(offsets).view(np.uint64) * GOLDEN_RATIO_64
