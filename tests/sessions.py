"""Spark session configs that must not affect query results, and helpers for running small queries concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from kerbline.sources.scratch import scratch_scope

# Disable auto-broadcast so that joins shuffle and hot keys are detected and split, as they would be on a cluster.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# A time zone with a half-hour UTC offset and daylight saving time.
NON_UTC_CONF = {"spark.sql.session.timeZone": "America/St_Johns"}

# The dataset fixtures that every query runs against, mapped to their Spark config overrides.
DATASET_CONFS = {
    "sample": {},
    "untidy_city": NO_BROADCAST_CONF | NON_UTC_CONF,
    "empty_city": {},
}

Query = Callable[[SparkSession, str], DataFrame]


@contextmanager
def changed_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def started_queries(
    request: pytest.FixtureRequest, queries: Mapping[str, Query]
) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Submit the query for each selected test in the module that is parametrized by ``name`` and ``city``.

    On small datasets, Spark scheduling overhead dominates the runtime, so several queries can share the cores.
    """
    spark = request.getfixturevalue("spark")

    def run_query(name: str, city: str, data_dir: str) -> pa.Table:
        session = spark.newSession()
        with changed_settings(session, DATASET_CONFS[city]), scratch_scope():
            return queries[name](session, data_dir).toArrow()

    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    cases = dict.fromkeys(
        (item.callspec.params["name"], item.callspec.params["city"])
        for item in selected_tests
    )
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {
            (name, city): pool.submit(
                run_query, name, city, request.getfixturevalue(city)
            )
            for name, city in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)
