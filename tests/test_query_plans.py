"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from kerbline.dataset import Dataset
from kerbline.operators.skew import salted_join
from kerbline.reports import REPORTS
from kerbline.search import street
from kerbline.sources.tables import read_table
from tests.sessions import changed_settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, small_sample) -> Dataset:
    return Dataset(spark, small_sample)


@pytest.mark.parametrize(
    "name",
    [
        "search_street_requests",
        "search_near_requests",
        "spaces_within_radius",
        "suggest_address_matches",
    ],
)
def test_bulk_searches_use_only_shuffled_equi_joins_on_large_tables(
    spark, data, plan_of, as_if_large, name
):
    plan = plan_of(REPORTS[name](spark, data.folder))
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|SinglePartition", plan)


def test_partial_deduplication_runs_before_single_shuffle(data, plan_of):
    for df in (data.history(), data.current_state(), data.inventory()):
        _, before_shuffle = plan_of(df).split("Exchange")
        assert re.search(r"WindowGroupLimit .* 1, Partial", before_shuffle)


@pytest.mark.parametrize("left_key", ["id", "greatest(id, 500)"])
def test_salted_join_shuffles_each_side_once_with_or_without_skew(
    spark, plan_of, as_if_large, left_key
):
    left_df = spark.range(1_000).selectExpr(f"{left_key} AS key", "id")
    right_df = spark.range(1_000).toDF("key")
    assert plan_of(salted_join(left_df, right_df, ["key"])).count("Exchange") == 2


def test_parking_stays_shuffles_and_parses_once_without_skew(spark, data, plan_of):
    plan = plan_of(REPORTS["parking_stays"](spark, data.folder))
    assert (plan.count("Exchange"), plan.count("RLIKE")) == (1, 1)
