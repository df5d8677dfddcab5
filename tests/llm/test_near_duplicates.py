from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from kerbline.llm import near_duplicates
from kerbline.llm.near_duplicates import (
    drop_near_duplicates,
    duplicate_components,
    similar_pairs,
)
from kerbline.llm.support.components import connected_components
from kerbline.llm.support.t_occurrence import InvertedIndex
from tests.comparison import sort_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_DOCUMENT,
    generate_text,
    mutate_words,
    table,
    split_into_words,
)


def reference_components(n_nodes: int, edges) -> list[set[int]]:
    component_by_node = [{node} for node in range(n_nodes)]
    for a, b in edges:
        for node in (merged := component_by_node[a] | component_by_node[b]):
            component_by_node[node] = merged
    return component_by_node


def shingles(text: str | None, words: int = 5) -> frozenset[tuple]:
    tokens = split_into_words(text, lower=True)
    return frozenset(
        tuple(tokens[i : i + words])
        for i in range(max(len(tokens) - words + 1, bool(tokens)))
    )


def reference_near_duplicates(rows, words: int = 5, percent: int = 80) -> list[tuple]:
    shingle_sets = [shingles(text, words) for _, text in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and 100 * len(a & b) >= percent * len(a | b)
    ]
    min_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in reference_components(len(rows), edges)
    ]
    return sort_rows(
        (doc_id, len(shingle_set), min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    )


def generate_duplicate_clusters(seed: int) -> list[tuple[int, str]]:
    """Generate star, chain and tree clusters of edited texts, with similarities above and below the threshold."""
    rng, texts = random.Random(seed), []
    for cluster in range(9):
        members = [
            f"{generate_text(0, 12)} {generate_text(seed + cluster + 1, rng.choice([25, 60, 150]))}"
        ]
        for _ in range(rng.choice([2, 10, 45])):
            parent = [members[0], members[-1], rng.choice(members)][cluster % 3]
            mutated = mutate_words(parent, rng.randrange(10**6), rng.randint(0, 3))
            members.append(
                mutated.split(" ", rng.choice([0, 0, 1]))[-1]
                + " tail" * rng.randint(0, 1)
            )
        texts += members
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "words, percent, cell_size",
    [(5, 80, 1 << 18), (5, 80, 700), (2, 93, 1), (3, 45, 2000)],
)
def test_components_match_all_pairs_reference(spark, words, percent, cell_size):
    rows = generate_duplicate_clusters(cell_size)
    result = duplicate_components(table(spark, rows), words, percent, cell_size)
    assert collect_rows(result) == reference_near_duplicates(rows, words, percent)


def test_similar_pairs_of_distinct_shingle_sets_are_listed_once(spark):
    rows = [*generate_duplicate_clusters(5), (1000, None), (1001, "")]
    min_ids = {shingles(text): doc_id for doc_id, text in reversed(rows) if text}
    pairs = [
        (*sorted((min_ids[a], min_ids[b])), len(a & b), len(a | b))
        for a, b in combinations(min_ids, 2)
    ]
    edges, members = similar_pairs(table(spark, rows), cell_size=900)
    assert (
        collect_rows(edges)
        == sorted(pair for pair in pairs if 100 * pair[2] >= 80 * pair[3])
        != []
    )
    assert collect_rows(members) == [
        (doc_id, min_ids.get(shingles(text), doc_id)) for doc_id, text in rows
    ]


def test_edge_case_rows_short_texts_and_threshold_boundary(spark):
    base_words = [f"w{i}" for i in range(104)]
    boundary_rows = [
        (1, " ".join(base_words)),
        (2, " ".join(base_words[:84])),
        (3, " ".join(base_words[21:])),
    ]
    short_rows = [
        (4, "ONE"),
        (5, "two three"),
        (6, "Two\nthree "),
        (7, "three two"),
        (8, ""),
        (None, "one"),
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        VERY_LONG_DOCUMENT,
        (9, mutate_words(VERY_LONG_DOCUMENT[1], 1, 500)),
        *boundary_rows,
        *short_rows,
    ]
    result = collect_rows(
        duplicate_components(
            table(spark, rows, ["role", "node", "component_id", "n_shingles"])
        )
    )
    assert result == reference_near_duplicates(rows)
    assert result[1:4] == [(1, 100, 1), (2, 80, 1), (3, 79, 3)]
    assert duplicate_components(table(spark, [])).collect() == []


def test_large_cluster_needs_few_probes_per_document(spark, as_if_large, monkeypatch):
    probe_counts = []
    original_fn = near_duplicates._seated
    monkeypatch.setattr(
        near_duplicates,
        "_seated",
        lambda *args: probe_counts.append(args[2].count()) or original_fn(*args),
    )
    text = generate_text(1, 200)
    rows = [
        *((seed, mutate_words(text, seed, 1)) for seed in range(1500)),
        *((seed, text) for seed in range(1500, 2500)),
    ]
    result = duplicate_components(table(spark, rows), cell_size=5000)
    assert collect_rows(result.groupBy("component_id").count()) == [(0, 2500)]
    assert sum(probe_counts) < 3 * 1500


def test_keeps_one_document_per_component(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (3, mutate_words(text, 1, 1)),
        (None, text),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, ""),
    ]
    docs = table(spark, rows, ["id", "stays", "n_rows"])
    deduplicated = drop_near_duplicates(docs, duplicate_components(docs))
    assert deduplicated.columns == docs.columns and collect_rows(
        deduplicated, "doc_id"
    ) == [(3,), (7,), (8,), (9,)]


def test_divide_skip_matches_brute_force_overlap_counts():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.zipf(1.4, rng.integers(1, 60)) % 50) for _ in range(200)]
    index = InvertedIndex(sets)
    for query in sets[:80]:
        min_overlaps, is_candidate = (
            rng.integers(1, 14) + rng.integers(0, 3, len(sets)),
            rng.random(len(sets)) < 0.8,
        )
        overlaps = [len(np.intersect1d(query, other)) for other in sets]
        expected = [
            (i, overlap)
            for i, overlap in enumerate(overlaps)
            if is_candidate[i] and overlap >= min_overlaps[i]
        ]
        assert (
            list(
                index.search(
                    np.append(query, 99), min_overlaps, bytearray(is_candidate)
                )
            )
            == expected
        )


@pytest.mark.parametrize("edges_per_task", [60, 1 << 20])
def test_path_and_star_graphs_are_connected_across_tasks(spark, edges_per_task):
    path = random.Random(2).sample(range(120), 120)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(150, 260)),
        (140, 141),
        (141, 140),
    ]
    result = connected_components(
        spark.createDataFrame(edges, "node long, parent long"), edges_per_task
    )
    assert collect_rows(result) == [
        (node, min(component))
        for node, component in enumerate(reference_components(260, edges))
        if node > min(component)
    ]
