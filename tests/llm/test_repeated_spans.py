from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from kerbline.llm.repeated_spans import remove_repeats
from kerbline.llm.support.burrows_wheeler import bounded_lcp_array, suffix_array
from tests.comparison import sort_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_DOCUMENT,
    generate_text,
    mutate_words,
    table,
)


def reference_repeat_masks(texts: list[bytes], min_words: int) -> list[np.ndarray]:
    words_by_doc = [text.split() for text in texts]
    hashes_by_doc = [
        [
            hash(tuple(words[start : start + min_words]))
            for start in range(len(words) - min_words + 1)
        ]
        for words in words_by_doc
    ]
    hash_counts = Counter(
        ngram_hash for hashes in hashes_by_doc for ngram_hash in hashes
    )
    masks = []
    for text, hashes in zip(texts, hashes_by_doc):
        word_spans = [word.span() for word in re.finditer(rb"\S+", text)]
        word_mask = np.zeros(len(word_spans), bool)
        byte_mask = np.zeros(len(text), bool)
        for start in (
            start
            for start, ngram_hash in enumerate(hashes)
            if hash_counts[ngram_hash] > 1
        ):
            word_mask[start : start + min_words] = True
        for run in re.finditer(b"\x01+", word_mask.tobytes()):
            byte_mask[word_spans[run.start()][0] : word_spans[run.end() - 1][1]] = True
        masks.append(byte_mask)
    return masks


def reference_repeated_spans(
    rows, min_bytes: int, min_words: int | None = None
) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    masks = (
        reference_repeat_masks(texts, min_words)
        if min_words
        else [np.zeros(len(text), bool) for text in texts]
    )
    hashes_by_doc = [
        [
            hash(text[start : start + min_bytes])
            for start in range(len(text) - min_bytes + 1)
        ]
        for text in texts
    ]
    hash_counts = Counter(
        ngram_hash for hashes in hashes_by_doc for ngram_hash in hashes
    )
    results = []
    for (doc_id, _), text, hashes, byte_mask in zip(rows, texts, hashes_by_doc, masks):
        for start in (
            start
            for start, ngram_hash in enumerate(hashes)
            if hash_counts[ngram_hash] > 1
        ):
            byte_mask[start : start + min_bytes] = True
        spans = [list(run.span()) for run in re.finditer(b"\x01+", byte_mask.tobytes())]
        results.append(
            (
                doc_id,
                spans,
                byte_mask.sum(),
                np.frombuffer(text, np.uint8)[~byte_mask].tobytes(),
            )
        )
    return sort_rows(results)


def run_remove_repeats(docs, *args) -> list[tuple]:
    spans_expr = "transform(spans, span -> array(span.start, span.end)) as spans"
    return collect_rows(
        remove_repeats(docs, *args).selectExpr(
            "doc_id", spans_expr, "n_removed", "kept_bytes"
        )
    )


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_suffix_and_bounded_lcp_arrays_match_reference(limit):
    rng = random.Random(limit)
    for text in [
        b"a" * 70,
        b"abc" * 30,
        *(bytes(rng.choices(b"ab\x00", k=size)) for size in range(1, 90)),
    ]:
        symbols = np.frombuffer(text := text + b"$", np.uint8)
        suffix_order = sorted(range(len(text)), key=lambda start: text[start:])
        expected_lcp = [
            min(len(os.path.commonprefix([text[a:], text[b:]])), limit)
            for a, b in zip(suffix_order, suffix_order[1:])
        ]
        assert suffix_array(symbols).tolist() == suffix_order
        assert bounded_lcp_array(
            symbols[np.array(suffix_order) - 1], limit
        ).tolist() == [-1, *expected_lcp, -1]


def test_matches_reference_on_edge_cases_and_min_bytes_boundary(spark):
    ascii_texts = [
        generate_text(seed, 200).encode("ascii", "ignore").decode() for seed in range(3)
    ]
    boundary_rows = [
        (1, f"<{ascii_texts[0][:400]}>"),
        (2, f"[{ascii_texts[0][:400]}]"),
        (3, f"<{ascii_texts[1][:399]}>"),
        (4, ascii_texts[1][:399]),
    ]
    cross_doc_rows = [
        (5, ascii_texts[2][:300]),
        (6, ascii_texts[2][300:600]),
        (7, ascii_texts[2][:600]),
    ]
    excerpts = (
        8,
        " ".join(
            VERY_LONG_DOCUMENT[1][start : start + 9000]
            for start in range(450_000, 520_000, 9050)
        ),
    )
    rows = [
        *EDGE_CASE_DOCUMENTS,
        VERY_LONG_DOCUMENT,
        *boundary_rows,
        *cross_doc_rows,
        excerpts,
        (9, "z" * 400),
        (10, "y" * 401),
    ]
    actual = run_remove_repeats(
        table(spark, rows, ["major", "row", "spans", "copies", "from", "n_removed"])
    )
    assert actual == reference_repeated_spans(rows, 400)
    assert [row[2] for row in actual[1:8]] == [400, 400, 0, 0, 0, 0, 0]


@pytest.mark.parametrize(
    "min_bytes, max_group_bytes", [(8, 1 << 19), (48, 1 << 19), (48, 300)]
)
def test_splitting_skewed_anchor_groups_preserves_results(
    spark, as_if_large, min_bytes, max_group_bytes
):
    text, rng = generate_text(4, 60), random.Random(4)
    rows = [(seed, mutate_words(text, seed % 120, 6)) for seed in range(150)]
    rows += [
        (seed, "".join(rng.choices(["ab" * 9, "a" * 20, "b"], k=20)))
        for seed in range(150, 200)
    ]
    assert run_remove_repeats(
        table(spark, rows), min_bytes, max_group_bytes
    ) == reference_repeated_spans(rows, min_bytes)


def test_matches_reference_on_min_words_boundary(spark):
    first, second = (" ".join(f"{letter}{i}" for i in range(50)) for letter in "pq")
    boundary_rows = [
        (1, f"a {first} b"),
        (2, first.replace(" ", " \n", 9)),
        (3, f"c {second}"),
        (4, f"d {second}!"),
    ]
    excerpt = (5, " ".join(VERY_LONG_DOCUMENT[1].split()[131_050:131_101]))
    rows = [
        *EDGE_CASE_DOCUMENTS,
        VERY_LONG_DOCUMENT,
        *boundary_rows,
        excerpt,
        (6, "x " * 50),
        (7, "y " * 51),
    ]
    actual = run_remove_repeats(
        table(spark, rows, ["major", "spans", "copies", "from"]), 400, 1 << 19, 50
    )
    assert actual == reference_repeated_spans(rows, 400, 50)
    assert [row[2] for row in actual[1:8]] == [
        len(first),
        len(first) + 9,
        0,
        0,
        len(excerpt[1].encode()),
        0,
        101,
    ]


def test_merges_word_and_byte_spans_in_skewed_groups(spark, as_if_large):
    rows = [(seed, mutate_words(generate_text(4, 90), seed, 30)) for seed in range(80)]
    assert (
        run_remove_repeats(table(spark, rows), 64, 300, 9)
        == reference_repeated_spans(rows, 64, 9)
        != reference_repeated_spans(rows, 64)
    )


def test_reports_passages_as_word_offsets_without_affecting_removal(spark):
    first, second = (" ".join(f"{letter}{i}" for i in range(50)) for letter in "pq")
    boundary_rows = [
        (1, f"a {first} b {first}"),
        (2, first.replace(" ", " \n", 9)),
        (3, f"c {second}"),
        (4, f"d {second}!"),
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *boundary_rows, (5, "x " * 50), (6, "y " * 51)]
    expected_passages = {
        1: [[1, 51], [52, 102]],
        2: [[0, 50]],
        6: [[0, 51]],
        1009: [[0, 700]],
        1100: [[0, 90]],
    }
    result_df = remove_repeats(
        table(spark, rows, ["passages", "spans"]), report_words=50
    )
    span_exprs = [
        f"transform({column}, span -> array(span.start, span.end))"
        for column in ("spans", "passages")
    ]
    expected = [
        (*row, expected_passages.get(row[0], []))
        for row in reference_repeated_spans(rows, 400)
    ]
    assert (
        collect_rows(
            result_df.selectExpr(
                "doc_id", span_exprs[0], "n_removed", "kept_bytes", span_exprs[1]
            )
        )
        == expected
    )


def test_kept_text_omits_multibyte_characters_split_by_span(spark):
    docs = table(
        spark, [(1, "1é shared words ä2"), (2, "3ĩ shared words ö4"), (3, None)]
    )
    expected = [("12", b"1\xc3\xa42"), ("34", b"3\xc4\xb64"), (None, b"")]
    assert collect_rows(remove_repeats(docs, 10), "kept_text", "kept_bytes") == expected


def test_empty_input_returns_no_rows(spark):
    assert run_remove_repeats(table(spark, [])) == []
