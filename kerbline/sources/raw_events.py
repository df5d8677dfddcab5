"""Batch and streaming readers for raw event files.

Two kinds of files may share a folder:

* *Landed polls* are stored under ``batch=<stamp>/`` or named ``*<stamp>.json``, where the stamp is the landing
  time. Each holds one feed response, or one per line; a ``.json`` file in a batch folder may also have
  single events as lines. Validation is per file: if any part is malformed, the whole file is rejected.
* *Archives* have any other name and may be of any size, so they are split and validated per line. A line is
  an event or an array of events, with an optional ``landed_at`` that defaults to the file's modification time.

The readers return ``spaceid``, ``occupancystate``, ``eventtime`` and ``landed_at``. Input that is blank or
truncated, or has the wrong structure or trailing content, yields no events. It produces a single row whose
``rejected`` struct holds the ``text`` and the source ``file`` with its ``size`` and ``modified_at``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from kerbline.functions.columns import pushdown_barrier, let_bind
from kerbline.functions.json_text import (
    STRICT_JSON,
    parse_document,
    parse_object_array,
    with_exact_numbers,
)
from kerbline.functions.text import strip
from kerbline.functions.times import parse_batch_stamp, parse_timestamp
from kerbline.operators.skew import get_shuffle_partitions
from kerbline.schemas import EVENT_FIELDS, RAW_EVENT_SCHEMA
from kerbline.sources.feed import parse_response
from kerbline.sources.storage import StoragePath

BATCH_PREFIX = "batch="

_FILE_METADATA_COLUMNS = ["file", "size", "modified_at"]
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BATCH_STAMP_PATTERN = r"\d{8}_\d{6}"
_PATH_STAMP_PATTERN = rf"({_BATCH_STAMP_PATTERN})(?:/[^/]*|\.json[^/]*)$"


def read_raw_events(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read raw events from one or more folders, files or globs."""
    return _load_raw_files(spark.read, path)


def stream_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw events from a folder. Each trigger reads all new files, so batches are not split."""
    StoragePath(spark, folder).make_folder()
    # By default the source would skip files that are copied in with an old modification time.
    return _load_raw_files(spark.readStream.option("maxFileAge", "36500d"), folder)


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing to one task per core, unless the session already sets the parallelism.

    By default, each streaming source launches a task per new file, up to 10,000, and does so again on restart.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)


def read_landed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read valid events from landed polls only, with their ``batch`` stamp and ``layout`` (file or folder)."""
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True).where(
        _has_batch_stamp()
    )
    layout = F.when(_is_flat_poll_file(), "file").otherwise("folder")
    return filter_valid_events(
        _parse_poll_events(
            files_df.withColumns({"batch": _batch_stamp_from_path(), "layout": layout})
        )
    )


def filter_valid_events(raw_df: DataFrame) -> DataFrame:
    """Drop rejected rows and the ``rejected`` column from a reader's output."""
    return raw_df.where(F.col("rejected").isNull()).drop("rejected")


def entry_stamp(name: str) -> str | None:
    """Extract the stamp from a batch folder or flat poll file name. Return None for any other name."""
    match = re.search(
        rf"^{BATCH_PREFIX}({_BATCH_STAMP_PATTERN})$|({_BATCH_STAMP_PATTERN})\.json",
        name,
    )
    return match and (match[1] or match[2])


def find_empty_poll_files(spark: SparkSession, path: str) -> DataFrame | None:
    """Return zero-byte flat poll files as rejected rows, or None if there are none. Spark scans skip such files."""
    empty_files = (
        file
        for glob in (path, f"{path}/*_*.json")
        for file in StoragePath(spark, glob).empty_files()
    )
    rejected_rows = [
        (file, 0, None, "")
        for file in empty_files
        if entry_stamp(file.rpartition("/")[2])
    ]
    return (
        spark.createDataFrame(
            rejected_rows, "file STRING, size LONG, modified_at TIMESTAMP, text STRING"
        )
        if rejected_rows
        else None
    )


def _load_raw_files(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Load polls and archives. Path filters are pushed down to the file listing, so only one scan opens each file."""
    polls_df = _parse_poll_events(
        reader.text(path, wholetext=True, recursiveFileLookup=True).where(
            _has_batch_stamp()
        )
    )
    # Spark counts each file as at least 4 MB, and would launch a task with its own shuffle files for every 32 polls.
    polls_df = polls_df.coalesce(
        max(
            get_shuffle_partitions(polls_df),
            polls_df.sparkSession.sparkContext.defaultParallelism,
        )
    )
    return polls_df.unionByName(
        _parse_archived_events(
            reader.text(path, recursiveFileLookup=True).where(~_has_batch_stamp())
        )
    )


def _parse_poll_events(files_df: DataFrame) -> DataFrame:
    metadata_columns = {
        "landed_at": F.coalesce(
            parse_batch_stamp(_batch_stamp_from_path()),
            "_metadata.file_modification_time",
        ),
        "state": F.struct(_file_metadata_columns()),
        "takes_single_events": F.col("_metadata.file_name").contains(".json")
        & ~_is_flat_poll_file(),
    }
    rejected = F.when(
        F.col("events").isNull(), F.col("state").withField("text", F.col("value"))
    )
    parsed_df = files_df.withColumns(metadata_columns).withColumn(
        "events", pushdown_barrier(_poll_file_events_expr())
    )
    exploded_df = parsed_df.withColumn("rejected", rejected).withColumn(
        "event", _explode_events("events")
    )
    return exploded_df.select(
        "event.*", "landed_at", "rejected", *files_df.drop("value").columns
    )


def _parse_archived_events(lines_df: DataFrame) -> DataFrame:
    non_blank_df = lines_df.select(
        strip("value").alias("text"), *_file_metadata_columns()
    ).where(F.col("text") != "")
    events_df = non_blank_df.withColumn(
        "event", _explode_events(_archive_line_events_expr())
    )
    *fields, landed_at = (
        F.col("event")[name].alias(name) for name in (*EVENT_FIELDS, "landed_at")
    )
    rejected = F.when(
        F.coalesce(*fields, landed_at).isNull(),
        F.struct(*_FILE_METADATA_COLUMNS, "text"),
    ).alias("rejected")
    return events_df.select(
        *fields,
        F.coalesce(parse_timestamp(landed_at), "modified_at").alias("landed_at"),
        rejected,
    )


@cache
def _poll_file_events_expr() -> Column:
    """Return an expression for a poll file's events (null if malformed). Cached because it takes seconds to build."""

    def parse_line(line: Column) -> Column:
        return F.when(
            F.col("takes_single_events"), _parse_json_line(line, RAW_EVENT_SCHEMA)
        ).otherwise(parse_response(line))

    lines = F.array_remove(F.transform(F.split("value", "\n"), strip), "")
    # flatten returns null if any line parses to null.
    return F.coalesce(
        F.when(F.size(lines) > 0, F.flatten(F.transform(lines, parse_line))),
        parse_response("value"),
    )


@cache
def _archive_line_events_expr() -> Column:
    return _parse_json_line(F.col("text"), f"{RAW_EVENT_SCHEMA}, landed_at STRING")


def _parse_json_line(line: Column, schema: str) -> Column:
    """Parse a trimmed line into events. Return null unless it is exactly one JSON object or one array of objects."""
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "corrupt"}

    def wrap_if_not_corrupt(row: Column) -> Column:
        return F.when(row["corrupt"].isNull(), F.array(row.dropFields("corrupt")))

    def wrap_if_not_null(row: Column) -> Column:
        return F.when(row.isNotNull(), F.array(row))

    def parse(text: Column) -> Column:
        # An object whose only closing brace ends the line has no trailing content, so most lines only need from_json.
        is_flat = text.startswith("{") & (
            F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1
        )
        return (
            F.when(
                is_flat,
                let_bind(
                    F.from_json(text, f"{schema}, corrupt STRING", options),
                    wrap_if_not_corrupt,
                ),
            )
            .when(
                text.startswith("{"),
                let_bind(parse_document(text, f"STRUCT<{schema}>"), wrap_if_not_null),
            )
            .otherwise(parse_object_array(text, f"STRUCT<{schema}>"))
        )

    return with_exact_numbers(line, EVENT_FIELDS, parse)


def _explode_events(events: Column | str) -> Column:
    """Explode to one row per event, or a single row with a null event for malformed input."""
    return F.explode(F.coalesce(events, F.array(F.lit(None))))


def _file_metadata_columns() -> list[Column]:
    fields = ("file_path", "file_size", "file_modification_time")
    return [
        F.col(f"_metadata.{field}").alias(name)
        for field, name in zip(fields, _FILE_METADATA_COLUMNS)
    ]


def _batch_stamp_from_path() -> Column:
    return F.regexp_extract("_metadata.file_path", _PATH_STAMP_PATTERN, 1)


def _is_flat_poll_file() -> Column:
    return F.col("_metadata.file_name").rlike(rf"{_BATCH_STAMP_PATTERN}\.json")


def _has_batch_stamp() -> Column:
    """Check the path for a batch stamp. This runs per row, so a substring check skips the regex for most archives."""
    may_be_stamped = F.col("_metadata.file_path").contains(BATCH_PREFIX) | F.col(
        "_metadata.file_name"
    ).contains("_")
    return may_be_stamped & (_batch_stamp_from_path() != "")
