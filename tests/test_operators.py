"""Tests for the generic operators against brute-force references on skewed data."""

from __future__ import annotations

import statistics
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import accumulate, product
from random import Random

import pytest
from pyspark.sql import functions as F

from kerbline.functions.columns import asc_nulls_last
from kerbline.operators import ranking
from kerbline.operators.medians import exact_medians
from kerbline.operators.ranking import first_per_key, rank_top_n_per_group, rank_top_n
from kerbline.operators.skew import is_hot_key, join_dimension, salted_join
from kerbline.operators.text_joins import edit_distance_join, pattern_join
from kerbline.operators.timeline import Timeline, as_of_join
from kerbline.sources.scratch import materialize
from tests.comparison import sort_rows, collect_rows
from tests.sessions import changed_settings

pytestmark = pytest.mark.usefixtures("as_if_large")

EPOCH = datetime(1970, 1, 1)
HOT_KEY_PREDICATE = "key = 'hot'"


def generate_skewed_keys(count: int, seed: int = 0) -> list[str | None]:
    rng = Random(seed)
    rare_pairs = (
        [f"k{rng.randrange(40)}", f"k{rng.randrange(40)}"] for _ in range(count)
    )
    return [rng.choice(["hot", "hot", None, *rare_keys]) for rare_keys in rare_pairs]


def max_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def facts(spark):
    return spark.createDataFrame(
        [(key, n) for n, key in enumerate(generate_skewed_keys(2_000))],
        "key STRING, n INT",
    )


@pytest.fixture
def dimension(spark):
    return spark.createDataFrame(
        [("hot", 0), (None, 1), *[(f"k{n}", n) for n in range(30)]],
        "key STRING, value INT",
    )


def test_is_hot_key_flags_only_skewed_keys(facts):
    assert collect_rows(
        facts.where(is_hot_key(facts, ["key"])).select("key").distinct()
    ) == [("hot",), (None,)]


def test_empty_input_has_no_hot_keys(facts):
    assert facts.where(is_hot_key(facts.where("n < 0"), ["key"])).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_matches_plain_join(facts, dimension, how):
    assert collect_rows(join_dimension(facts, dimension, ["key"], how)) == collect_rows(
        facts.join(dimension, "key", how)
    )


def test_join_dimension_distributes_hot_key_across_partitions(spark, facts, dimension):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with changed_settings(spark, settings):
        assert max_partition_fraction(facts.join(dimension, "key", "left")) > 1 / 3
        assert max_partition_fraction(join_dimension(facts, dimension, ["key"])) < 1 / 5


@pytest.mark.parametrize("other_hot", ["k1", "hot"])
def test_salted_join_matches_plain_join_with_skew_on_either_side(
    spark, facts, other_hot
):
    right_df = spark.createDataFrame(
        [(other_hot, n) for n in range(50)] + [("hot", 1), ("hot", 1)],
        "key STRING, m INT",
    )
    assert collect_rows(salted_join(facts, right_df, ["key"])) == collect_rows(
        facts.join(right_df, "key")
    )


def test_skew_is_handled_for_small_inputs_with_high_fan_out(spark):
    requests_df, spaces_df = (
        materialize(spark.range(count).selectExpr("'hot' AS key", "id"))
        for count in (20_000, 500)
    )
    with changed_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "10m",
            "spark.sql.shuffle.partitions": "8",
        },
    ):
        assert (
            max_partition_fraction(
                salted_join(requests_df, spaces_df.toDF("key", "space"), ["key"])
            )
            < 1.2 / 8
        )
        exploded_df = spaces_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(99)))
        )
        assert exploded_df.where(is_hot_key(exploded_df, ["key"])).count() == 500 * 99


def test_rank_top_n_is_correct_with_two_level_merge(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_MERGE_ROWS", 20)
    df = spark.range(0, 1_000, numPartitions=9).select(
        (F.col("id") * 37 % 1_000).alias("n")
    )
    assert collect_rows(rank_top_n(df, asc_nulls_last("n"), 10), "n") == list(
        zip(range(10))
    )


def test_first_per_key_keeps_one_whole_row_with_nulls_last(spark):
    rows = [
        ("a", None, 1),
        ("a", "y", 2),
        ("a", "x", None),
        ("a", "x", 9),
        (None, None, 2),
        (None, None, 1),
    ]
    deduped_df = first_per_key(
        spark.createDataFrame(rows, "key STRING, label STRING, n INT"),
        ["key"],
        "label",
        "n",
    )
    assert collect_rows(deduped_df) == [("a", "x", 9), (None, None, 1)]


@pytest.mark.parametrize("limit", [0, 3, 1_500])
def test_rank_top_n_overall_and_per_group(spark, limit):
    df = spark.range(4_000).select(
        (F.col("id") % 7 > 0).alias("key"), (F.col("id") * 37 % 4_001).alias("n")
    )
    groups = defaultdict(list)
    for key, n in collect_rows(df):
        groups[key].append(n)
    expected = [
        (key, n, rank)
        for key, values in groups.items()
        for rank, n in enumerate(values[:limit], start=1)
    ]
    assert collect_rows(
        rank_top_n_per_group(df, ["key"], asc_nulls_last("n"), limit)
    ) == sort_rows(expected)
    smallest = sorted(groups[True] + groups[False])[:limit]
    assert collect_rows(
        rank_top_n(df, asc_nulls_last("n"), limit), "rank", "n"
    ) == list(enumerate(smallest, start=1))


def test_medians_are_exact_with_approximate_bounds(spark):
    rng = Random(1)
    groups = {
        "even": [rng.random() for _ in range(3_000)],
        "ties": [1.0] * 700 + [2.0] * 700,
        "few": [5.0, 1.0],
    }
    groups["odd"] = [rng.expovariate(1) for _ in range(1_001)]
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    medians_df = exact_medians(
        spark.createDataFrame(rows, "key STRING, value DOUBLE"),
        ["key"],
        ["value"],
        accuracy=100,
    )
    assert dict(collect_rows(medians_df)) == {"none": None} | {
        key: statistics.median(values) for key, values in groups.items()
    }


@pytest.fixture
def series() -> dict[str, list[tuple[datetime, int]]]:
    """Return a sorted time series per key around the epoch, with bursts, isolated rows and multi-hour gaps."""
    rng = Random(2)

    def generate_rows(count: int) -> list[tuple[datetime, int]]:
        offsets = accumulate(
            rng.choice([1, 60, 900, 3_600, 20_000]) for _ in range(count)
        )
        return [
            (EPOCH + timedelta(seconds=offset - 90_000), rng.randrange(-5, 6))
            for offset in offsets
        ]

    return {"hot": generate_rows(300), "a": generate_rows(40), "b": generate_rows(1)}


@pytest.fixture
def timeline(spark, series) -> Timeline:
    rows = [
        (key, ts.replace(tzinfo=UTC), n)
        for key, rows in series.items()
        for ts, n in rows
    ]
    return Timeline.of(
        spark.createDataFrame(rows, "key STRING, at TIMESTAMP, n INT"),
        "key",
        "at",
        F.expr(HOT_KEY_PREDICATE),
    )


def test_lag_lead_and_running_totals_carry_across_time_buckets(timeline, series):
    expected = []
    for key, rows in series.items():
        values = [n for _, n in rows]
        expected += zip(
            [key] * len(rows),
            [ts for ts, _ in rows],
            accumulate(values),
            [None, *values],
            [*values[1:], None],
        )
    actual_df = (
        timeline.with_previous(before="n").with_next(after="n").running_totals("n").rows
    )
    assert collect_rows(actual_df, "key", "at", "n", "before", "after") == sort_rows(
        expected
    )


def test_running_maxima_carry_across_time_buckets(timeline, series):
    expected = [
        (key, *row)
        for key, rows in series.items()
        for row in zip(dict(rows), accumulate(dict(rows).values(), max))
    ]
    assert collect_rows(
        timeline.running_maxima("n").rows, "key", "at", "n"
    ) == sort_rows(expected)


def test_subsecond_burst_is_distributed_across_partitions(spark):
    burst_df = spark.range(8_000).select(
        F.lit("hot").alias("key"), F.timestamp_micros("id").alias("at")
    )
    assert (
        max_partition_fraction(
            Timeline.of(burst_df, "key", "at").with_next(until="at").hot
        )
        < 0.5
    )


def test_adjacent_spans_merge_across_time_buckets(timeline, series):
    expected = []
    for key, rows in series.items():
        for (start, n), (end, _) in zip(rows, [*rows[1:], (None, None)]):
            if (
                n > -4
                and expected
                and expected[-1][0] == key
                and expected[-1][2] == start
            ):
                expected[-1] = (key, expected[-1][1], end, expected[-1][3] + n)
            elif n > -4:
                expected.append((key, start, end, n))
    merged_df = (
        timeline.with_next(until="at")
        .where(F.col("n") > -4)
        .merge_touching("until", n=F.sum)
    )
    assert collect_rows(merged_df, "key", "at", "until", "n") == sort_rows(expected)


def test_as_of_join_selects_latest_event_and_breaks_ties_by_smallest_value(
    spark, series
):
    rng = Random(3)
    events = [
        (key, ts, n)
        for key, rows in series.items()
        for ts, value in rows
        for n in (value, rng.choice([None, 0]))
    ]
    probe_times = [
        ts + timedelta(seconds=offset)
        for ts, _ in series["hot"][:80]
        for offset in (-1, 0, 7_200)
    ]
    probes = [
        (rng.choice(["hot", "hot", "a", "b", "unknown"]), ts, probe_id)
        for probe_id, ts in enumerate(probe_times)
    ]

    def get_latest_event(key, probe_ts):
        candidates = [
            (ts, n)
            for event_key, ts, n in events
            if event_key == key and ts <= probe_ts
        ]
        return min(
            candidates,
            key=lambda event: (EPOCH - event[0], event[1] is None, event[1]),
            default=(None, None),
        )

    def make_df(rows, schema):
        return spark.createDataFrame(
            [(key, ts.replace(tzinfo=UTC), n) for key, ts, n in rows], schema
        )

    probes_df = make_df(probes, "key STRING, asked TIMESTAMP, probe INT")
    events_df = make_df(events, "key STRING, at TIMESTAMP, n INT")
    joined_df = as_of_join(
        probes_df, events_df, "key", "asked", "at", ["n"], F.expr(HOT_KEY_PREDICATE)
    )
    assert collect_rows(joined_df, "probe", "at", "n") == [
        (probe_id, *get_latest_event(key, ts)) for key, ts, probe_id in probes
    ]


def test_pattern_join_matches_sql_like(spark):
    rng = Random(4)
    texts = {"".join(rng.choices("AB É", k=rng.randrange(25))) for _ in range(120)}
    patterns = {
        "".join(rng.choices("AAB É%_", k=rng.randrange(9))) for _ in range(120)
    } | {max(texts, key=len)}
    pairs_df = spark.createDataFrame(
        list(product(patterns, texts)), "pattern STRING, text STRING"
    )
    joined_df = pattern_join(
        pairs_df.select("pattern").distinct(), pairs_df.select("text").distinct()
    )
    assert collect_rows(joined_df) == collect_rows(
        pairs_df.where("text LIKE concat('%', pattern, '%')")
    )


def test_edit_distance_join_finds_all_pairs_within_threshold(spark):
    rng = Random(5)
    vocabulary = {
        "".join(rng.choices("AB1 🚗", k=rng.choice([0, 1, 3, 6, 7, 12, 40])))
        for _ in range(60)
    }

    def add_typos(word: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(word) + 1)
            word = (
                word[:position]
                + rng.choice(["", "A", "É"])
                + word[position + rng.randrange(2) :]
            )
        return word

    queries = {add_typos(word) for word in sorted(vocabulary) * 4}
    pairs_df = spark.createDataFrame(
        list(product(queries, vocabulary)), "typed STRING, known STRING"
    )
    joined_df = edit_distance_join(
        pairs_df.select("typed").distinct(), pairs_df.select("known").distinct()
    )
    assert collect_rows(joined_df) == collect_rows(
        pairs_df.withColumn("edits", F.levenshtein("typed", "known")).where(
            "edits <= 2"
        )
    )
