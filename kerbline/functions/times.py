"""Timestamp parsing and UTC calendar arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.columns import ColumnOrName

MICROS = 1_000_000
HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset. Return null for any other input."""
    trimmed = F.trim(text)
    zoned = (
        F.when(F.current_timezone().isin("UTC", "Etc/UTC"), trimmed)
        .when(
            F.length(trimmed) == len("yyyy-MM-dd"),
            F.concat(trimmed, F.lit("T00:00:00Z")),
        )
        .when(
            trimmed.endswith("Z") | F.substring(trimmed, -6, 1).isin("+", "-"), trimmed
        )
        .otherwise(F.concat(trimmed, F.lit("Z")))
    )
    return F.when(
        _has_standard_format(trimmed) | trimmed.rlike(_ISO_TIMESTAMP_PATTERN),
        zoned.try_cast("timestamp"),
    )


def _has_standard_format(text: Column) -> Column:
    """Detect the usual report format, which can skip the regex because the cheaper cast validates it as strictly."""
    has_expected_shape = (F.octet_length(text) == len("2025-03-04T04:36:24.000")) & (
        F.substring(text, 5, 1) == "-"
    )
    return has_expected_shape & text.startswith("2") & text.endswith(".000")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS)


def period_number(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: ColumnOrName, period_seconds: int) -> Column:
    return F.timestamp_seconds(
        period_number(timestamp, period_seconds) * period_seconds
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    return F.pmod(period_number(timestamp, HOUR), 24).cast("int")


def utc_weekday(timestamp: ColumnOrName) -> Column:
    """Return the ISO weekday in UTC, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(timestamp)) + 1


def batch_stamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a sortable landing batch name, ``yyyyMMdd_HHmmss`` in UTC."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), DAY)
    time_suffix = F.format_string(
        "_%02d%02d%02d",
        F.floor(second_of_day / HOUR),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return F.concat(F.date_format(utc_date(timestamp), "yyyyMMdd"), time_suffix)


def parse_batch_stamp(stamp: ColumnOrName) -> Column:
    """Parse a batch stamp into a timestamp, or return null if it is invalid."""
    iso = F.regexp_replace(
        stamp, r"^(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z", "$1-$2-$3T$4:$5:$6"
    )
    return parse_timestamp(iso)
