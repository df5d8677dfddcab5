from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from kerbline.llm.quality import fit_log_ratios, evaluate_quality
from kerbline.llm.queries import read_table, read_trusted_documents
from tests.comparison import sort_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_DOCUMENT,
    get_executed_plan,
    generate_text,
    table,
    split_into_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
ZERO_WEIGHTS = np.zeros(64)


def reference_metrics(text: str | None) -> tuple:
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, word_chars = sum(map((text or "").count, "#*$%&|<>")), len(
        b"".join(words).decode()
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_on_edge_cases(spark):
    multiline_doc = (1, "a b\n \n \na b\na b\r\n\n#*$ %&|<> a b\na b")
    rows = [
        *EDGE_CASE_DOCUMENTS,
        VERY_LONG_DOCUMENT,
        multiline_doc,
        (2, "x y"),
        (3, "z x y"),
        (4, "z"),
    ]
    quality_df = evaluate_quality(
        table(spark, rows, ["n_words", "kept", "score", "other"]), ZERO_WEIGHTS
    )
    assert collect_rows(quality_df, "doc_id", *METRIC_COLUMNS) == sort_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )
    assert quality_df.where(
        "kept = base_failed or other != 'other' or score != 0"
    ).isEmpty()


def test_thresholds_are_inclusive(spark):
    def make_text(n_repeated: int, n_distinct: int) -> str:
        return " ".join(["la"] * n_repeated + [f"w{i}" for i in range(n_distinct)])

    docs = table(
        spark,
        enumerate(
            [make_text(0, 49), make_text(0, 50), make_text(25, 25), make_text(26, 25)]
        ),
    )
    assert collect_rows(
        evaluate_quality(docs, ZERO_WEIGHTS, min_score=0), "doc_id", "kept"
    ) == list(enumerate([0, 1, 1, 0]))


def test_score_is_length_normalized_and_rejects_spam(spark):
    # Synthetic spam: every word is followed by symbols.
    spam = [
        (100 + seed, generate_text(seed, 200).replace(" ", "### "))
        for seed in range(20)
    ]
    docs = table(
        spark,
        [*((seed, generate_text(seed, 400)) for seed in range(100)), *spam],
        ["trusted", "bucket"],
    )
    log_ratios = fit_log_ratios(
        docs,
        table(spark, [(None, "")] + [(seed % 50, "") for seed in range(100)]),
        buckets=1024,
    )
    assert collect_rows(evaluate_quality(docs, log_ratios).where("kept"), "doc_id") == [
        (seed,) for seed in range(100)
    ]
    original_score, repeated_score = collect_rows(
        evaluate_quality(
            table(spark, [spam[0], (0, f"{spam[0][1]}### " * 10)]), log_ratios
        ),
        "score",
    )
    assert original_score == pytest.approx(repeated_score, rel=0.02)
    assert np.array_equal(
        log_ratios,
        fit_log_ratios(
            docs.repartition(5), spark.range(50).toDF("doc_id"), buckets=1024
        ),
    )


def test_fit_respects_max_trusted(spark):
    docs = table(spark, [(1, "left " * 500), (2, "right " * 500)])
    scores = evaluate_quality(
        docs, fit_log_ratios(docs, docs, buckets=64, max_trusted=1)
    ).select("score")
    assert [score > 0 for (score,) in collect_rows(scores)] == [False, True]


def test_handles_empty_trusted_set_and_empty_input(spark):
    empty_df = table(spark, [])
    assert np.allclose(fit_log_ratios(table(spark, EDGE_CASE_DOCUMENTS), empty_df), 0)
    assert (
        evaluate_quality(empty_df, fit_log_ratios(empty_df, empty_df)).collect() == []
    )


def test_predicts_held_out_labels_without_shuffle(spark, sample):
    docs = read_table(spark, sample, "documents")
    labels = read_table(spark, sample, "labels")
    quality_df = evaluate_quality(
        docs,
        fit_log_ratios(
            docs, read_trusted_documents(spark, sample).where("doc_id % 2 = 0")
        ),
    )
    predictions = collect_rows(
        quality_df.where("not base_failed and doc_id % 2 = 1").join(labels, "doc_id"),
        "quality",
        "kept",
    )
    assert set(predictions) == {(0, False), (1, True)}
    assert (
        "Exchange" not in get_executed_plan(quality_df)
        and get_executed_plan(quality_df.where("kept")).count("ArrowEvalPython") == 1
    )
