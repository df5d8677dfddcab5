"""Read WARC archives into complete payloads, reassembling segments and decoding chunked transfer encoding."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.support.arrays import batch_by_size
from kerbline.llm.support.files import read_files
from kerbline.llm.support.texts import SLICE_BYTES, Columns, map_batches, slice_batches
from kerbline.operators.skew import join_dimension

_CAPTURE_SCHEMA = pa.schema(
    dict.fromkeys(["file", "record_id", "record_type", "url"], pa.string())
    | {
        "page_id": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
    }
    | {"error": pa.string(), "payload": pa.binary()}
)
_SEGMENT_SCHEMA = pa.schema(
    {"origin": pa.string(), "number": pa.int64(), "file": pa.string()}
    | {"fields": pa.map_(pa.string(), pa.string()), "block": pa.binary()}
)

# Maximum size of a binary value in Spark.
_MAX_VALUE_BYTES = (1 << 31) - (1 << 20)

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")

Fields = dict[str, str]


class _CorruptRecordError(Exception):
    """Raised when a record cannot be reconstructed. The message is the error code."""


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of ``.warc`` and ``.warc.gz`` files, each under 2 GB, into one row per logical record.

    The columns are ``file``, ``record_id``, ``record_type``, ``url``, ``page_id``, ``payload_digest`` (Base32
    SHA-1), ``payload_bytes``, ``error`` and ``payload``. Revisit records have a digest but no payload.

    Unsegmented records are decoded without a shuffle. Segments are partitioned by origin ID and sorted by
    segment number, so they can span files and each task holds one payload at a time. Duplicate segments
    are ignored. A corrupt record is returned with a null payload and an ``error`` of
    ``missing_segment``, ``conflicting_segments``, ``length_mismatch``, ``too_long``,
    ``bad_framing`` or ``digest_mismatch``. If parsing a file fails, its remainder becomes a single
    ``unreadable_file`` row. Empty directories and files produce no rows.
    """

    def iter_unsegmented_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file, fields, block in _iter_raw_records(batches):
            if block is None:
                yield _build_record_row(file, fields, error="unreadable_file")
            elif _segment_origin_id(fields) is None:
                yield _reassemble_record(
                    [{"file": file, "fields": fields, "block": block, "number": None}]
                )

    def iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file, fields, block in _iter_raw_records(batches):
            if (origin_id := _segment_origin_id(fields)) is not None:
                yield origin_id, _parse_int64(
                    fields["warc-segment-number"]
                ) or 0, file, fields, block

    def iter_reassembled_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in slice_batches(batches, "block")
            for row in batch.to_pylist(maps_as_pydicts="strict")
        )
        return (
            _reassemble_record(group)
            for _, group in groupby(rows, itemgetter("origin"))
        )

    files = read_files(spark, path, "*.{warc,warc.gz}")
    segments = map_batches(
        files,
        _SEGMENT_SCHEMA,
        lambda batches: _to_column_batches(iter_segments(batches)),
    )
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    reassembled = map_batches(
        sorted_segments,
        _CAPTURE_SCHEMA,
        lambda batches: _to_column_batches(iter_reassembled_records(batches)),
    )
    return map_batches(
        files,
        _CAPTURE_SCHEMA,
        lambda batches: _to_column_batches(iter_unsegmented_records(batches)),
    ).union(reassembled)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to responses on digest, adding the response's ``payload_bytes`` and its page ID as ``refers_to``.

    Both are null if no response matches. ``records`` is scanned three times, so materialize it without payloads first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = records.where(
        (F.col("record_type") == "response") & F.col("error").isNull()
    )
    agg_exprs = [
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    ]
    originals = responses.groupBy("payload_digest").agg(*agg_exprs)
    revisits = join_dimension(
        records.where(is_revisit).drop("payload_bytes", "refers_to"),
        originals,
        ["payload_digest"],
    )
    return (
        records.where(~is_revisit)
        .withColumn("refers_to", F.lit(None).cast("long"))
        .unionByName(revisits)
    )


def _to_column_batches(rows: Iterable[tuple]) -> Iterator[Columns]:
    for batch in batch_by_size(
        rows, lambda row: 256 + len(row[-1] or b""), SLICE_BYTES
    ):
        yield [list(column) for column in zip(*batch)]


def _iter_raw_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Fields, bytes | None]]:
    """Yield ``(file, header fields, block)`` per record, or ``(file, {}, None)`` for a file's unreadable remainder."""
    for batch in batches:
        for path, content in zip(*batch.columns):
            file, raw_bytes = path.as_py(), content.as_py()
            stream = (
                gzip.GzipFile(fileobj=io.BytesIO(raw_bytes))
                if raw_bytes.startswith(b"\x1f\x8b")
                else io.BytesIO(raw_bytes)
            )
            try:
                for line in stream:
                    if line.strip():
                        yield file, *_read_record(line, stream)
            except (_CorruptRecordError, EOFError, gzip.BadGzipFile, zlib.error):
                yield file, {}, None


def _read_record(version_line: bytes, stream: BinaryIO) -> tuple[Fields, bytes]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name = line.partition(":")[0].strip().lower()
            fields[name] = line.partition(":")[2].strip()
    length = _parse_int64(fields.get("content-length"))
    if (
        not version_line.startswith(b"WARC/")
        or length is None
        or not 0 <= length <= _MAX_VALUE_BYTES
    ):
        raise _CorruptRecordError("unreadable_file")
    if len(block := stream.read(length)) < length or stream.read(4).strip(b"\r\n"):
        raise _CorruptRecordError("unreadable_file")
    return fields, block


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text or "")
        and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


def _segment_origin_id(fields: Fields) -> str | None:
    """Return the origin ID shared by a record's segments, or None if the record is unsegmented."""
    if "warc-segment-number" not in fields:
        return None
    return fields.get("warc-segment-origin-id", fields.get("warc-record-id"))


def _reassemble_record(segments: Iterable[dict]) -> tuple:
    """Build the output row for a record from its sorted segments."""
    remaining = iter(segments)
    first = next(remaining)
    file, fields = first["file"], first["fields"]
    try:
        block = (
            _concat_segments(first, remaining)
            if "warc-segment-number" in fields
            else first["block"]
        )
        if fields.get("warc-type") == "revisit":
            return _build_record_row(file, fields)
        is_http = fields.get("content-type", "").startswith("application/http")
        return _build_record_row(
            file, fields, _extract_http_body(block) if is_http else block
        )
    except _CorruptRecordError as exc:
        return _build_record_row(file, fields, error=str(exc))


def _concat_segments(first: dict, remaining: Iterator[dict]) -> bytes:
    if first["number"] != 1:
        raise _CorruptRecordError("missing_segment")
    last, block = first, bytearray(first["block"])
    for segment in remaining:
        if segment["number"] > last["number"] + 1:
            raise _CorruptRecordError("missing_segment")
        if segment["number"] > last["number"]:
            block += segment["block"]
        elif segment["block"] != last["block"]:
            raise _CorruptRecordError("conflicting_segments")
        if len(block) > _MAX_VALUE_BYTES:
            raise _CorruptRecordError("too_long")
        last = segment
    # Only the last segment declares the total length.
    if "warc-segment-total-length" not in last["fields"]:
        raise _CorruptRecordError("missing_segment")
    if _parse_int64(last["fields"]["warc-segment-total-length"]) != len(block):
        raise _CorruptRecordError("length_mismatch")
    return bytes(block)


def _extract_http_body(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping chunk sizes, chunk extensions and trailers."""
    separator = _BLANK_LINE.search(message)
    if not separator:
        raise _CorruptRecordError("bad_framing")
    if not _IS_CHUNKED.search(message, 0, separator.start()):
        return message[separator.end() :]
    chunks, offset = [], separator.end()
    while size_line := _CHUNK_SIZE.match(message, offset):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if message[end : end + 2] != b"\r\n":
            break
        chunks.append(message[size_line.end() : end])
        offset = end + 2
    raise _CorruptRecordError("bad_framing")


def _build_record_row(
    file: str, fields: Fields, payload: bytes | None = None, error: str | None = None
) -> tuple:
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    digest = declared_digest if algorithm == "SHA1" else None
    if payload is not None:
        sha1 = hashlib.sha1(payload).digest()
        if digest not in (None, base64.b32encode(sha1).decode(), sha1.hex().upper()):
            raise _CorruptRecordError("digest_mismatch")
        digest = base64.b32encode(sha1).decode()
    header_values = [
        fields.get(name) for name in ("warc-record-id", "warc-type", "warc-target-uri")
    ]
    size = None if payload is None else len(payload)
    return (
        file,
        *header_values,
        _parse_int64(fields.get("warc-page-id")),
        digest,
        size,
        error,
        payload,
    )
