"""Tests for search arguments and error handling in the DataFrame API and the registered SQL functions."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.dataset import Dataset
from kerbline.search import near, replay, street
from kerbline.search.geocoding import select_best_candidates
from kerbline.search.sql_functions import register_search_functions
from kerbline.sources.scratch import materialize
from tests.comparison import collect_rows, utc


@pytest.fixture(scope="module")
def data(spark, untidy_city) -> Dataset:
    return Dataset(spark, untidy_city)


@pytest.fixture(scope="module")
def enriched(spark, data):
    df = materialize(data.enriched())
    df.createOrReplaceTempView("events_to_search")
    data.table("gazetteer").createOrReplaceTempView("addresses_to_search")
    register_search_functions(spark, "events_to_search", "addresses_to_search")
    return df


@pytest.mark.parametrize(
    "term", ["", "main", "o'día", "M_IN", "1%ST", "\\", "' OR 1=1 --", "(lot"]
)
def test_street_search_sql_matches_dataframe_api(spark, enriched, term):
    sql_df = spark.sql(
        "SELECT * FROM search_street(:term, max_results => 7)", args={"term": term}
    )
    assert collect_rows(sql_df) == collect_rows(
        street.search_street(enriched, term, limit=7)
    )
    assert sql_df.isEmpty() == (term == "' OR 1=1 --")


@pytest.mark.parametrize(
    "address, status, limit, radius",
    [
        (" 10 orvanta\tplaza", "OCCUPIED", 1_200, 0),
        ("Remote 2", "VACANT", 40, 500),
        ("Remote 4", "VACANT", 40, 500),
    ],
)
def test_near_search_sql_matches_dataframe_api(
    spark, data, enriched, address, status, limit, radius
):
    sql_df = spark.sql(
        "SELECT * FROM search_near(?, ?, ?, ?)", args=[address, status, limit, radius]
    )
    api_df = near.search_near_address(
        enriched, data.table("gazetteer"), address, status, limit, radius
    )
    assert collect_rows(sql_df) == collect_rows(api_df) != []


def test_omitted_arguments_use_defaults(spark, data, enriched):
    assert collect_rows(street.search_street(enriched), "rank", "status") == [
        (rank, "VACANT") for rank in range(1, 6)
    ]
    assert collect_rows(spark.sql("SELECT * FROM list_streets()")) == collect_rows(
        street.list_streets(enriched, 20)
    )
    expected_df = near.search_near_address(
        enriched, data.table("gazetteer"), "1 Elm St", "VACANT", 5, 500
    )
    assert (
        collect_rows(spark.sql("SELECT * FROM search_near('1 Elm St')"))
        == collect_rows(expected_df)
        != []
    )


def test_unknown_address_raises_but_empty_area_returns_no_rows(spark, data, enriched):
    gazetteer_df = data.table("gazetteer")
    with pytest.raises(LookupError, match="address: 1 Elm. Try adding"):
        near.search_near_address(enriched, gazetteer_df, "1 Elm")
    with pytest.raises(PySparkException, match="address: 1 Elm. Try adding"):
        spark.sql("SELECT * FROM search_near('1 Elm')").collect()
    assert near.search_near_address(enriched, gazetteer_df, "Far Away Farm").isEmpty()
    assert near.search_near_address(
        enriched, gazetteer_df, "1 Elm St", limit=-1
    ).isEmpty()
    assert near.search_near_address(
        enriched, gazetteer_df, "10 Orvanta Plaza", radius_meters=-1
    ).isEmpty()


def test_replay_from_history_matches_replay_from_raw_events(data):
    requests_df = data.table("address_requests").withColumn("max_results", F.lit(1))
    resolved_df = near.resolve_requests(
        requests_df, select_best_candidates(data.table("gazetteer"))
    )
    from_raw_df = replay.nearest_at_request_time(
        resolved_df, data.table("sensor_events"), data.inventory()
    )
    from_history_df = replay.nearest_at_request_time(
        resolved_df, materialize(data.history()), data.inventory()
    )
    assert collect_rows(from_history_df) == collect_rows(from_raw_df) != []


def test_sql_wildcards_avoid_catastrophic_backtracking(spark, enriched):
    for suffix, expected_count in (("Y", 0), ("X", 5)):
        assert (
            spark.sql(
                "SELECT * FROM search_street(?)", args=["X%" * 40 + suffix]
            ).count()
            == expected_count
        )


def test_point_search_sql_matches_dataframe_api(spark, enriched):
    sql_df = spark.sql(
        "SELECT * FROM search_near_point(34.051, -118.251, max_results => 900)"
    )
    api_df = near.search_near_point(enriched, 34.051, -118.251, limit=900)
    assert collect_rows(sql_df) == collect_rows(api_df.drop("event_timestamp")) != []


def test_replay_in_high_occupancy_area_stops_at_first_matching_ring(spark, monkeypatch):
    probe_counts, state_at = [], replay.state_at
    monkeypatch.setattr(
        replay,
        "state_at",
        lambda df, *args: probe_counts.append(df.count()) or state_at(df, *args),
    )
    spaces_df = spark.range(3_000).selectExpr(
        "string(id) AS spaceid", "id / 1e5 AS latitude", "0D AS longitude"
    )
    vacant_df = spaces_df.selectExpr(
        "spaceid",
        "'VACANT' AS occupancystate",
        "timestamp_seconds(0) AS event_timestamp",
    )
    history_df = vacant_df.union(
        spaces_df.where("spaceid != '100'").selectExpr(
            "spaceid", "'OCCUPIED'", "timestamp_seconds(9)"
        )
    )
    request_df = spark.createDataFrame(
        [(1, utc("2025-03-04"), "x", None, 1, 5_000)], schemas.ADDRESS_REQUESTS_SCHEMA
    )
    resolved_df = near.resolve_requests(
        request_df, spark.sql("SELECT 'X' AS place, 0D AS lat, 0D AS lon"), suffix=""
    )
    assert collect_rows(
        replay.nearest_at_request_time(resolved_df, history_df, spaces_df), "spaceid"
    ) == [("100",)]
    assert probe_counts == [24, 168]


def test_match_all_pattern_keeps_only_top_n_candidate_labels(spark, as_if_large):
    spaces = [(f"S{i:03}", f"{999 - i // 2} MAIN ST", "VACANT") for i in range(400)]
    labelled_df = spark.createDataFrame(
        [*spaces, ("A1", "1 MAIN ST", "OCCUPIED")], ["spaceid", "text", "status"]
    )
    searches_df = spark.createDataFrame(
        [("%", "VACANT"), ("80_ M", "VACANT")], ["pattern", "status"]
    )
    block_numbers = {"%": (997, 998, 999), "80_ M": (807, 808, 809)}
    expected = [
        (pattern, "VACANT", f"{number} MAIN ST")
        for pattern in block_numbers
        for number in block_numbers[pattern]
    ]
    assert (
        collect_rows(street.select_candidate_labels(searches_df, labelled_df, 3))
        == expected
    )
