"""Helpers for comparing Spark results with DuckDB results or plain Python values, ignoring row order."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbline.dataset import TABLES


def run_sql(sql: str, dataset_dir: str) -> pa.Table:
    """Run DuckDB SQL over views of a dataset's tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{dataset_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, within floating-point tolerance."""
    actual = _canonicalize_table(actual)
    expected = _canonicalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for field in actual.schema:
        actual_values, expected_values = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_values.to_numpy(),
                expected_values.to_numpy(),
                rtol=1e-10,
                atol=1e-7,
                equal_nan=True,
            )
            matches &= (
                actual_values.is_null().to_numpy()
                == expected_values.is_null().to_numpy()
            )
        elif actual_values.equals(expected_values):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_values.to_pylist(), expected_values.to_pylist()
                    )
                ]
            )
        mismatches = np.flatnonzero(~matches)[:3]
        actual_values, expected_values = (
            actual.take(mismatches).to_pylist(),
            expected.take(mismatches).to_pylist(),
        )
        assert (
            matches.all()
        ), f"{field.name}: {actual_values} instead of {expected_values}"


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last, with timestamps as naive UTC datetimes."""
    table = _strip_time_zones((df.select(*columns) if columns else df).toArrow())
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def _strip_time_zones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(list(zip(table.column_names, types))))


def _canonicalize_table(table: pa.Table) -> pa.Table:
    """Normalize JSON formatting, strip time zones and sort rows."""
    if "document" in table.column_names:
        normalized = pa.array(
            [json.dumps(json.loads(text)) for text in table["document"].to_pylist()],
            pa.string(),
        )
        table = table.set_column(
            table.column_names.index("document"), "document", normalized
        )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return _strip_time_zones(table).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def great_circle_meters(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the distance in metres between two (latitude, longitude) points, using their unit vectors' angle."""
    u, v = (
        np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
        for lat, lon in np.radians([a, b])
    )
    return float(6_371_008.8 * np.arctan2(np.linalg.norm(np.cross(u, v)), u @ v))


def utc(text: str) -> datetime:
    """Parse a UTC timestamp for a DataFrame; :func:`collect_rows` returns it as ``datetime.fromisoformat(text)``."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)
