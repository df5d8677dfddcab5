"""Test that each sketch's estimate is within its documented error bound of the exact result."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from kerbline.analytics import estimates, queries
from kerbline.dataset import Dataset
from kerbline.model.events import is_timed
from tests.comparison import collect_rows


@pytest.fixture(params=["untidy_city", "sample"])
def data(spark, request) -> Dataset:
    return Dataset(spark, request.getfixturevalue(request.param))


def assert_quantiles(
    actual: list[tuple],
    values_by_group: dict,
    quantiles: list[float],
    rank_error: float,
) -> None:
    assert {group: count for group, count, *_ in actual} == {
        group: len(values) for group, values in values_by_group.items()
    }
    for group, count, *approx_quantiles in actual:
        values = sorted(values_by_group[group])
        assert approx_quantiles == sorted(approx_quantiles)
        for quantile, estimate in zip(quantiles, approx_quantiles, strict=True):
            min_rank = math.floor((quantile - rank_error) * count)
            max_rank = math.ceil((quantile + rank_error) * count) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )


def test_active_space_counts_are_within_five_percent(spark, data):
    space_ids_by_day = defaultdict(list)
    for spaceid, landed_at in collect_rows(
        data.table("sensor_events"), "spaceid", "landed_at"
    ):
        space_ids_by_day[landed_at.date()].append(spaceid)
    actual = collect_rows(queries.approx_active_spaces(spark, data.folder))
    assert [(day, row_count) for day, row_count, *_ in actual] == sorted(
        (day, len(space_ids)) for day, space_ids in space_ids_by_day.items()
    )
    for day, _, *approx_counts in actual:
        for window_days, estimate in zip((1, 7), approx_counts):
            space_ids = {
                spaceid
                for days_ago in range(window_days)
                for spaceid in space_ids_by_day.get(day - timedelta(days_ago), [])
            } - {None}
            assert estimate == pytest.approx(len(space_ids), rel=0.05, abs=2)


def test_active_spaces_handles_high_cardinality_and_null_ids(spark):
    events = spark.sql(
        "SELECT if(id > 0, string(id), NULL) AS spaceid, timestamp_seconds(if(id > 0, 86400, 0)) AS landed_at"
        " FROM range(200001)"
    )
    null_id_counts, high_cardinality_counts = collect_rows(
        estimates.active_spaces(events), "day_spaces", "week_spaces"
    )
    assert null_id_counts == (0, 0) and high_cardinality_counts == pytest.approx(
        (200_000, 200_000), rel=0.05
    )


def test_landing_delay_quantiles_are_within_half_percent_rank_error(spark, data):
    first_landed_at = {}
    for *event_key, landed_at in collect_rows(
        data.reports().where(is_timed()), "spaceid", "event_timestamp", "landed_at"
    ):
        first_landed_at.setdefault(tuple(event_key), landed_at)
    delays = defaultdict(list)
    for (_, event_timestamp), landed_at in first_landed_at.items():
        delays[landed_at.date()].append((landed_at - event_timestamp).total_seconds())
    assert_quantiles(
        collect_rows(queries.approx_landing_delay(spark, data.folder)),
        delays,
        [0.5, 0.9, 0.99],
        0.005,
    )


def test_stay_quantiles_are_within_one_percent_rank_error(spark, data):
    blockface_by_space = dict(collect_rows(data.inventory(), "spaceid", "blockface"))
    durations = defaultdict(list)
    for spaceid, seconds in collect_rows(
        queries.parking_stays(spark, data.folder), "spaceid", "stay_seconds"
    ):
        if blockface_by_space.get(spaceid) and seconds is not None:
            durations[blockface_by_space[spaceid]].append(seconds)
    assert_quantiles(
        collect_rows(queries.approx_stay_quantiles(spark, data.folder)),
        durations,
        [0.25, 0.5, 0.95],
        0.01,
    )


def test_finds_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark):
    rng = Random(0)
    addresses = [f"{int(rng.paretovariate(0.4))} main st" for _ in range(60_000)]
    addresses += [f"{n} elm st" for n in range(60_000)]
    requests = [
        (rng.choice([address, f" {address.upper()}\t"]),) for address in addresses
    ] + [(None,), (" ",)] * 500
    actual = collect_rows(
        estimates.frequent_addresses(spark.createDataFrame(requests, "address STRING"))
    )

    exact_counts = Counter(address.upper() for address in addresses)
    total = len(addresses)
    assert {
        address for address, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[0] for row in actual}
    for address, estimate, reported_total in actual:
        assert (
            exact_counts[address]
            >= 0.001 * total
            >= abs(estimate - exact_counts[address])
            and reported_total == total
        )
