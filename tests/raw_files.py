"""Helpers for writing synthetic raw files in the feeds' landing format."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from kerbline.sources.tables import WEEK_PARTITION, table_version


def event(
    spaceid: str | None, state: str | None, eventtime: str | None, **extra: object
) -> dict:
    return {
        "spaceid": spaceid,
        "occupancystate": state,
        "eventtime": eventtime,
        **extra,
    }


def make_meter(
    spaceid: str,
    blockface: str,
    latitude: object = "34.05",
    longitude: object = "-118.251",
) -> dict:
    return {
        "spaceid": spaceid,
        "blockface": blockface,
        "latlng": {"latitude": latitude, "longitude": longitude},
    }


def write_file(directory: str | Path, name: str, content: list | str) -> str:
    """Write a list as a single-line JSON array, or a string verbatim, and return the file path."""
    path = Path(directory) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        content if isinstance(content, str) else json.dumps(content), encoding="utf-8"
    )
    return str(path)


@contextmanager
def spoil_weeks(spark: SparkSession, table: str, *days: str) -> Iterator[None]:
    """Temporarily corrupt the weekly partitions containing ``days``, so that reading them fails the test."""
    table_dir = Path(urlparse(table_version(spark, table).path).path)
    weeks = [(date.fromisoformat(day) - date(1970, 1, 1)).days // 7 for day in days]
    original_contents = {
        path: path.read_bytes()
        for week in weeks
        for path in table_dir.glob(f"{WEEK_PARTITION}={week}/part-*")
    }
    assert len(original_contents) >= len(days)
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)
