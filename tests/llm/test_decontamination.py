from __future__ import annotations

import random
import re

import numpy as np
import pytest

from kerbline.llm.decontamination import MatchConfig, find_leaks
from tests.comparison import sort_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_DOCUMENT,
    get_executed_plan,
    generate_text,
    table,
)


def make_benchmark_df(spark, items):
    return table(spark, items, ["size", "block", "before"]).withColumnRenamed(
        "doc_id", "item_id"
    )


def normalise_text(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def reference_min_edits(item: str, text: str, config: MatchConfig) -> int | None:
    """Return the minimum edit distance among passages within budget, using a full DP table per item offset."""
    if len(item) < config.min_chars:
        return (
            0
            if len(item.split()) >= config.min_words and f" {item} " in f" {text} "
            else None
        )
    item_codes, text_codes = (
        np.array([ord(char) for char in string]) for string in (item, text)
    )
    min_length = min(len(item), config.passage_chars)
    offsets = np.arange(len(text) + 1, dtype=np.int16)
    distances = []
    rows = np.zeros((len(item) - min_length + 1, len(text) + 1), np.int16)
    for length in range(1, len(item) + 1):
        prev_rows = rows[: len(item) - length + 1]
        rows = prev_rows + 1
        rows[:, 1:] = np.minimum(
            rows[:, 1:],
            prev_rows[:, :-1]
            + (text_codes != item_codes[length - 1 :][: len(rows), None]),
        )
        rows = np.minimum.accumulate(rows - offsets, axis=1) + offsets
        if length >= min_length and rows.min() <= config.budget(length):
            distances.append(int(rows.min()))
    return min(distances, default=None)


def add_typos(text: str, rng: random.Random, n_edits: int) -> str:
    """Return the text with synthetic typos."""
    for _ in range(n_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "q", text[index] + "q"]) + text[index + 1 :]
        )
    return text


@pytest.mark.parametrize(
    "matching, block_chars",
    [(MatchConfig(), 1 << 21), (MatchConfig(40, 20, 3, 12), 400)],
)
def test_filtered_banded_alignment_matches_full_alignment(spark, matching, block_chars):
    rng = random.Random(5)
    items = [
        (seed, generate_text(900 + seed, n_words))
        for seed, n_words in enumerate([2, 6, 9, 14, 18, 25, 45, 60])
    ]
    docs = []
    for doc_id in range(96):
        item = items[doc_id % len(items)][1]
        leak = add_typos(
            item, rng, rng.randrange(len(item) * matching.edit_percent // 45 + 1)
        )
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 3 * 5)} {leak} {generate_text(-doc_id, doc_id % 5 * 3)}",
            )
        )
    expected = []
    for item_id, item in ((item_id, normalise_text(text)) for item_id, text in items):
        for doc_id, text in docs:
            edits = reference_min_edits(item, normalise_text(text), matching)
            expected += [(doc_id, item_id, edits)] * (edits is not None)
    leaks = find_leaks(
        table(spark, docs), make_benchmark_df(spark, items), matching, block_chars
    )
    assert 20 < len(expected) < 90
    min_edits_df = (
        leaks.selectExpr("doc_id", "inline(leaks)")
        .groupBy("doc_id", "item_id")
        .min("edits")
    )
    assert collect_rows(min_edits_df) == sorted(expected)


def test_finds_excerpt_at_every_offset(spark):
    item = generate_text(79, 45)
    padding = "0123456789" * 3
    excerpts = [
        item[start : start + size]
        for size in (60, 75, 106)
        for start in range(len(item) - size + 1)
    ]
    docs = table(
        spark, enumerate(f"{padding}{excerpt}{padding}" for excerpt in excerpts)
    )
    leaks = find_leaks(docs, make_benchmark_df(spark, [(7, item)])).selectExpr(
        "doc_id", "inline(leaks)"
    )
    bounds = [
        (30 + excerpt.startswith(" "), 30 + len(excerpt.rstrip()))
        for excerpt in excerpts
    ]
    assert collect_rows(leaks) == [
        (doc_id, 7, start, end, 0) for doc_id, (start, end) in enumerate(bounds)
    ]


def test_edited_excerpts_match_full_alignment_at_every_offset(spark):
    rng = random.Random(6)
    item = generate_text(80, 32)
    docs = []
    for start in range(len(item) - 50):
        excerpt = add_typos(
            item[start : start + rng.randrange(50, 130)], rng, rng.randrange(14)
        )
        docs.append(
            (
                start,
                f"{generate_text(start, start % 4)} {excerpt} {generate_text(-start, start % 3)}",
            )
        )
    expected = [
        (doc_id, reference_min_edits(item, normalise_text(text), MatchConfig()))
        for doc_id, text in docs
    ]
    assert 20 < sum(edits is None for _, edits in expected) < len(docs) - 20
    leaks = find_leaks(table(spark, docs), make_benchmark_df(spark, [(7, item)]))
    assert (
        collect_rows(leaks.selectExpr("doc_id", "array_min(leaks.edits) as edits"))
        == expected
    )


def test_long_passage_matches_when_short_passages_exceed_edit_budget(spark):
    item = generate_text(81, 45)
    # The corruption in the middle of these excerpts is synthetic.
    docs = table(
        spark,
        [
            (edits, item[23:68] + "0" * edits + item[68 + edits : 123])
            for edits in (10, 11)
        ],
    )
    leaks = find_leaks(docs, make_benchmark_df(spark, [(7, item)])).selectExpr(
        "doc_id", "inline(leaks)"
    )
    assert collect_rows(leaks, "doc_id", "edits") == [(10, 10)]


def test_short_items_require_exact_whole_word_match(spark):
    # These questions and their misspelt variants are synthetic.
    items = [
        (1, "Who built Kalomi?"),
        (2, "2 + 2 = 4"),
        (3, "Who built Kalomi first?"),
        (4, "who built kalomi"),
    ]
    cases = [
        ("Who built Kalomi?", [(1, 0, 16, 0), (4, 0, 16, 0)]),
        (
            "😀 WHO built\nKalomi, first of all",
            [(1, 2, 18, 0), (3, 2, 25, 0), (4, 2, 18, 0)],
        ),
        ("2+2=4, so 2+2=4", [(2, 0, 5, 0), (2, 10, 15, 0)]),
        *[
            (text, [])
            for text in (
                "12+2=4",
                "2+2=40",
                "who built kalomis",
                "who buillt kalomi",
                "who built",
                "kalomi",
            )
        ],
    ]
    result = find_leaks(
        table(spark, enumerate(text for text, _ in cases), parts=1),
        make_benchmark_df(spark, items),
    )
    assert [
        (row.text, list(map(tuple, row.leaks)))
        for row in result.sort("doc_id").collect()
    ] == cases


def test_items_with_too_few_words_are_skipped_and_logged(spark, caplog):
    items = make_benchmark_df(
        spark, [(1, "ka"), *[(2, "lo, mi")] * 2, (3, "ren tu sha"), (4, "vinda" * 6)]
    )
    docs = table(spark, [(1, f"ka lo mi ren tu sha {'vinda' * 6}")])
    assert collect_rows(find_leaks(docs, items).selectExpr("leaks.item_id")) == [
        ([3, 4],)
    ]
    assert collect_rows(
        find_leaks(docs, items, MatchConfig(min_words=1)).selectExpr("leaks.item_id")
    ) == [([1, 2, 3, 4],)]
    assert caplog.messages == [
        "Skipped 2 benchmark items of under 30 characters and under 3 words"
    ]


def test_leak_offsets_refer_to_original_text(spark):
    item = generate_text(77, 50).replace("ß", "s")
    reformatted = item.upper().replace(" ", " ,\n")
    docs = table(
        spark,
        [
            (1, f"😀  Ü: {reformatted}!"),
            (2, f"{item} {generate_text(1, 40)} {item}"),
            (3, item[60:230]),
        ],
    )
    reformatted_leaks, repeated_leaks, excerpt_leaks = (
        row.leaks
        for row in find_leaks(docs, make_benchmark_df(spark, [(7, item)]))
        .sort("doc_id")
        .collect()
    )
    assert [tuple(leak) for leak in reformatted_leaks] == [
        (7, 6, 6 + len(reformatted), 0)
    ]
    assert [leak.end - leak.start for leak in repeated_leaks] == [
        len(item)
    ] * 2 and len(excerpt_leaks) == 1


def test_matches_do_not_span_documents(spark):
    item = generate_text(78, 15)
    docs = table(spark, [(1, item[:45]), (2, item[45:])], parts=1)
    assert (
        find_leaks(docs, make_benchmark_df(spark, [(7, item)]))
        .where("contaminated")
        .isEmpty()
    )


def test_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        *[(4, generate_text(1100, 20))] * 2,
        (None, "a" * 900),
        (6, VERY_LONG_DOCUMENT[1][-150:]),
    ]
    rows = [*EDGE_CASE_DOCUMENTS, VERY_LONG_DOCUMENT]
    result = find_leaks(
        table(spark, rows, ["leaks", "contaminated", "item_id"]),
        make_benchmark_df(spark, items),
    )
    expected = sort_rows(
        (doc_id, {1100: [4], 1008: [None], 2000: [6]}.get(doc_id, []), "item_id")
        for doc_id, _ in rows
    )
    assert (
        collect_rows(result.selectExpr("doc_id", "leaks.item_id as items", "item_id"))
        == expected
    )
    assert "Exchange" not in get_executed_plan(result)


def test_empty_tables(spark):
    assert (
        find_leaks(
            table(spark, []), make_benchmark_df(spark, [(1, generate_text(1, 30))])
        ).collect()
        == []
    )
    result = find_leaks(table(spark, EDGE_CASE_DOCUMENTS), make_benchmark_df(spark, []))
    assert collect_rows(result, "contaminated") == [(False,)] * len(EDGE_CASE_DOCUMENTS)
