"""Write web pages as WARC 1.1 archives (ISO 28500), with revisit records for duplicates and segments for large pages."""

from __future__ import annotations

import base64
import gzip
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.support.files import (
    RECORD_SCHEMA,
    prepare_output_folder,
    write_records,
)
from kerbline.llm.support.storing import materialize
from kerbline.llm.support.texts import Columns, map_batches, slice_batches
from kerbline.operators.skew import join_dimension

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

# Profile URI defined by the WARC standard for revisits with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    file_bytes: int = 64 << 20,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new or empty directory.

    The payload is the UTF-8 HTML, encoded as an HTTP response in chunks of ``chunk_bytes``. Payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is stored as a ``response``
    and the others as ``revisit`` records. A block longer than ``segment_bytes`` overflows into
    ``continuation`` records, which roll over to the next file once the current one reaches ``file_bytes``.

    Null HTML becomes an empty payload, a null URL is written as ``about:blank``, and a null ID is omitted
    and sorts lowest. Duplicate rows each get a record, and all rows tied for the highest ID are
    responses. Empty input produces an empty directory. Other columns are ignored.
    """
    output_dir = prepare_output_folder(pages.sparkSession, path)
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    namespace = uuid.uuid5(uuid.NAMESPACE_URL, f"{output_dir} {warc_date}")

    def make_record_id(*parts: object) -> str:
        return f"<{uuid.uuid5(namespace, repr(parts)).urn}>"

    def encode_page(page: dict, record_id: str) -> Iterator[bytes]:
        # If a payload has exactly one original, derive its ID from the digest so that revisits can compute it too.
        original_id = (
            make_record_id(page["digest"]) if page["n_originals"] == 1 else None
        )
        common_fields = {
            "WARC-Date": warc_date,
            "WARC-Target-URI": quote(page["url"] or b"about:blank", string.punctuation),
        }
        page_fields = common_fields | {
            "WARC-Page-ID": page["page_id"],
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
            "Content-Type": "application/http;msgtype=response",
        }
        if page["n_originals"] and page["page_id"] != page["original"]:
            revisit_fields = {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": original_id,
            }
            yield _encode_record(
                "revisit", record_id, page_fields | revisit_fields, _HTTP_HEAD
            )
            return
        response_id = original_id or record_id
        block = _HTTP_HEAD + _encode_chunked(page["payload"], chunk_bytes)
        head, *rest = _split_bytes(block, segment_bytes)
        yield _encode_record(
            "response",
            response_id,
            page_fields | {"WARC-Segment-Number": 1 if rest else None},
            head,
        )
        for number, segment in enumerate(rest, 2):
            fields = common_fields | {
                "WARC-Segment-Origin-ID": response_id,
                "WARC-Segment-Number": number,
            }
            fields["WARC-Segment-Total-Length"] = (
                len(block) if number > len(rest) else None
            )
            yield _encode_record(
                "continuation", make_record_id(response_id, number), fields, segment
            )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        counter = count()
        offset = 0
        for batch in slice_batches(batches, "payload"):
            rows = []
            for page in batch.to_pylist():
                for record in encode_page(
                    page, make_record_id(partition_id, next(counter))
                ):
                    rows.append(
                        (
                            f"pages-{partition_id:06d}-{offset // file_bytes:05d}.warc.gz",
                            offset,
                            record[:-1],
                        )
                    )
                    offset += len(record)
            yield [list(column) for column in zip(*rows)]

    write_records(
        map_batches(
            _with_revisit_targets(pages, min_revisit_bytes),
            RECORD_SCHEMA,
            encode_partition,
        ),
        output_dir,
        "\0",
    )


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """For pages that share a payload, add their highest page ID and the number of rows with that ID.

    Duplicates are detected by digest only, and heavily duplicated payloads are spread across all tasks to avoid skew.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        payload.alias("payload"),
    )
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    id_counts = (
        pages.where(F.length("payload") >= min_bytes)
        .groupBy("digest", "page_id")
        .count()
    )
    max_id_struct = F.max(
        F.struct(
            F.col("page_id").alias("original"), F.col("count").alias("n_originals")
        )
    )
    digest_stats = id_counts.groupBy("digest").agg(
        max_id_struct.alias("largest"), F.count("*").alias("n_ids")
    )
    return join_dimension(
        pages,
        materialize(
            digest_stats.where(F.col("n_ids") > 1).select("digest", "largest.*")
        ),
        ["digest"],
    )


def _split_bytes(content: bytes, size: int) -> list[bytes]:
    return [content[start : start + size] for start in range(0, len(content), size)]


def _encode_chunked(payload: bytes, size: int) -> bytes:
    return b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in [*_split_bytes(payload, size), b""]
    )


def _encode_record(
    record_type: str, record_id: str, fields: dict[str, object], block: bytes
) -> bytes:
    """Encode a record as a separate gzip member. The result always ends in a zero byte."""
    fields = (
        {"WARC-Type": record_type, "WARC-Record-ID": record_id}
        | fields
        | {"Content-Length": len(block)}
    )
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    member = gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block), 4, mtime=0
    )
    # A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MB and for an empty member.
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)
