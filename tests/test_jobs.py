"""Test the batch jobs from landing to serving. All polls, files and corrupt documents are synthetic."""

from __future__ import annotations

import json
import logging
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

from kerbline import schemas
from kerbline.model.events import current_state
from kerbline.plans.landing import (
    LandingReport,
    land_inventory,
    land_polls,
    read_landed_polls,
)
from kerbline.plans.serving import publish_serving_view
from kerbline.plans.state import upsert_state
from kerbline.search.near import search_near_point
from kerbline.search.street import list_streets, search_street
from kerbline.sources.tables import migrate_tables, read_table, replace_table
from tests.comparison import collect_rows, utc
from tests.raw_files import event

NINE = "2025-03-04T09:00:00"
TEN = "2025-03-04T10:00:00"


def polls(spark, *rows):
    rows_with_ids = [
        (poll_id, utc(timestamp), status, body)
        for poll_id, (timestamp, status, body) in enumerate(rows)
    ]
    return spark.createDataFrame(rows_with_ids, schemas.FEED_POLLS_SCHEMA)


def read_part_files(directory: str) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in Path(directory).rglob("part-*")}


def test_lands_only_valid_polls_and_preserves_payloads(spark, lake):
    body = json.dumps(
        [event(" a", "VACANT", "soon", battery=[3]), event(7, None, None)], indent=1
    )
    polls_df = polls(
        spark,
        (f"{TEN}.9", 200, body),
        (TEN, 503, body),
        (TEN, None, None),
        (NINE, 200, body[:-1]),
    )
    assert land_polls(polls_df, lake.raw_events) == LandingReport(
        sound=1, failed=2, malformed=1
    )
    (landed_file,) = read_part_files(lake.raw_events).items()
    assert landed_file[0].parent.name == "batch=20250304_100000" and json.loads(
        landed_file[1]
    ) == json.loads(body)
    assert collect_rows(
        read_landed_polls(spark, lake.raw_events), "spaceid", "eventtime"
    ) == [(" a", "soon"), ("7", None)]


def test_landing_rerun_adds_missing_polls_without_modifying_existing_files(spark, lake):
    poll = (TEN, 200, json.dumps([event("a", "VACANT", NINE)]))
    land_polls(polls(spark, poll), lake.raw_events)
    original_files = read_part_files(lake.raw_events)
    for _ in range(2):
        land_polls(polls(spark, poll, poll, (NINE, *poll[1:])), lake.raw_events)
    assert original_files.items() <= read_part_files(lake.raw_events).items()
    batch_counts = read_landed_polls(spark, lake.raw_events).groupBy("batch").count()
    assert collect_rows(batch_counts) == [
        ("20250304_090000", 1),
        ("20250304_100000", 2),
    ]


def test_upsert_overwrites_state_only_with_newer_events(spark, lake):
    def upsert(*rows):
        reports = [
            (spaceid, state, timestamp and utc(timestamp))
            for spaceid, state, timestamp in rows
        ]
        schema = "spaceid STRING, occupancystate STRING, event_timestamp TIMESTAMP"
        upsert_state(spark.createDataFrame(reports, schema), lake.current_state)

    upsert(
        ("tie", "stored", TEN),
        ("late", "stored", TEN),
        ("newer", "stored", NINE),
        ("undated", "stored", None),
    )
    incoming = {"tie": TEN, "late": NINE, "newer": TEN, "undated": NINE, "x": None}
    upsert(*[(spaceid, "new", timestamp) for spaceid, timestamp in incoming.items()])
    states = dict(
        collect_rows(read_table(spark, lake.current_state), "spaceid", "occupancystate")
    )
    assert states == {
        "tie": "stored",
        "late": "stored",
        "newer": "new",
        "undated": "new",
        "x": "new",
    }


A, B = (json.dumps(event(spaceid, "VACANT", NINE)) for spaceid in "ab")


def test_migration_keeps_source_table_when_copy_fails_validation(spark, lake):
    # The JSON writer truncates timestamps to millisecond precision.
    replace_table(spark.sql("SELECT timestamp_micros(1000001) AS at"), lake.history)
    with pytest.raises(OSError, match="differs from its source"):
        migrate_tables(spark, [lake.history], "json")
    assert collect_rows(spark.table(lake.history)) == [
        (datetime(1970, 1, 1, 0, 0, 1, 1),)
    ]
