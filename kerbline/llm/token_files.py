"""Read and write token ids as entropy-coded binary files, compressed to near their unigram entropy.

A directory contains ``manifest.json``, which stores the shared frequency table, and files named
``tokens-<start>.rans`` that sort in stream order. Each file is a sequence of frames of whole documents.
All numbers are little-endian.

====================  ==========================================================================================
header                ``RANS``, the stream offset (64 bits), then the document, block and word counts and the
                      CRC-32 of the frequency table (32 each)
directory             per document: id (64 bits), null id flag (8) and token count (32)
checkpoints           per block of 16,384 ids: word offset and CRC-32 of the ids (32 each), 32 states (64 each)
checksum              the CRC-32 of the preceding bytes of the frame
words and line feed   the encoder output in 32-bit words, followed by the byte 10
====================  ==========================================================================================
"""

from __future__ import annotations

import io
import json
import struct
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbline.llm.packing import ID_BYTES, ID_TYPE, STREAM_SCHEMA
from kerbline.llm.support.arrays import binary_array, lengths_to_offsets, run_offsets
from kerbline.llm.support.files import (
    RECORD_SCHEMA,
    prepare_output_folder,
    read_files,
    write_records,
)
from kerbline.llm.support.rans import CHECKPOINT, RansCoder, scaled_frequencies
from kerbline.llm.support.storing import WorkerSingleton
from kerbline.llm.support.texts import Columns, map_batches, slice_batches, text_bytes
from kerbline.sources.storage import StoragePath

_MANIFEST = "manifest.json"
_SUFFIX = ".rans"
_MAGIC = b"RANS"
_HEADER_FORMAT = "<4sQIIII"
_DIRECTORY_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])

_ID_COUNTS_SCHEMA = pa.schema({"id": pa.int64(), "count": pa.int64()})


def write_token_files(
    stream_df: DataFrame,
    path: str,
    file_bytes: int = 64 << 20,
    frame_tokens: int = 1 << 20,
) -> None:
    """Write the output of :func:`kerbline.llm.packing.token_stream` to a new or empty directory.

    The first pass builds the frequency table, and the second encodes each partition without a shuffle. Files
    roll over once they reach ``file_bytes``. The manifest is written last, so a missing manifest indicates an
    incomplete write. Null and duplicate document ids are preserved, a very long document produces one frame
    with many blocks, and an empty stream produces only a manifest.
    """
    output_dir = prepare_output_folder(stream_df.sparkSession, path)
    frequencies = scaled_frequencies(_count_token_ids(stream_df))
    coder = WorkerSingleton(stream_df.sparkSession, lambda: RansCoder(frequencies))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_name = ""
        bytes_written = 0
        expected_start = None
        for batch in slice_batches(batches, "ids", frame_tokens * ID_BYTES):
            starts = batch["start"].to_numpy()
            offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
            for start_row, end_row in pairwise(
                run_offsets(starts - offsets[:-1]).tolist()
            ):
                if starts[start_row] != expected_start or bytes_written >= file_bytes:
                    file_name = f"tokens-{starts[start_row]:019d}{_SUFFIX}"
                    bytes_written = 0
                frame = _encode_frame(batch[start_row:end_row], coder.get())
                bytes_written = bytes_written + len(frame)
                expected_start = (
                    starts[start_row] + offsets[end_row] - offsets[start_row]
                )
                yield [file_name], [starts[start_row]], [frame]

    write_records(
        map_batches(
            stream_df.select(STREAM_SCHEMA.names), RECORD_SCHEMA, encode_partition
        ),
        output_dir,
        "\n",
    )
    (output_dir / _MANIFEST).write_text(
        json.dumps(
            {"n_files": len(output_dir.names()), "frequencies": frequencies.tolist()}
        )
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into a DataFrame with columns ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    Tasks decode files in parallel, and decoding is vectorized across a frame's blocks. A missing file or a
    checksum mismatch fails the job, since a model must not be trained on corrupt ids.
    """
    input_dir = StoragePath(spark, path)
    manifest = json.loads((input_dir / _MANIFEST).read_text())
    if (
        sum(file_name.endswith(_SUFFIX) for file_name in input_dir.names())
        != manifest["n_files"]
    ):
        raise ValueError(
            f"{path} does not hold the {manifest['n_files']} files that were written"
        )
    coder = WorkerSingleton(spark, lambda: RansCoder(np.array(manifest["frequencies"])))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for file_name, content in zip(*batch.columns):
                try:
                    yield from _decode_documents(content.as_py(), coder.get())
                except (ValueError, struct.error) as exc:
                    raise ValueError(f"{file_name} is damaged: {exc}") from exc

    return map_batches(
        read_files(spark, path, f"*{_SUFFIX}"), STREAM_SCHEMA, decode_partition
    )


def _count_token_ids(stream_df: DataFrame) -> np.ndarray:
    """Count the occurrences of each token id. At most one row per vocabulary entry is collected to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(0, np.int64)
        for batch in slice_batches(batches, "ids", 4 << 20):
            prev_counts = counts
            counts = np.bincount(
                text_bytes(batch["ids"])[0].view(ID_TYPE), minlength=len(counts)
            )
            counts[: len(prev_counts)] += prev_counts
        yield np.flatnonzero(counts), counts[counts > 0]

    ids, counts = (
        map_batches(stream_df.select("ids"), _ID_COUNTS_SCHEMA, count_partition)
        .groupBy("id")
        .sum("count")
        .toArrow()
        .columns
    )
    return np.bincount(ids.to_numpy(), counts.to_numpy(), minlength=1)


def _encode_frame(documents: pa.RecordBatch, coder: RansCoder) -> bytes:
    directory = np.empty(len(documents), _DIRECTORY_DTYPE)
    directory["doc_id"], directory["n_tokens"] = (
        documents["doc_id"].fill_null(0),
        documents["n_tokens"],
    )
    directory["is_null"] = documents["doc_id"].is_null()
    checkpoints, words = coder.encode(text_bytes(documents["ids"])[0].view(ID_TYPE))
    sizes = len(directory), len(checkpoints), len(words)
    metadata = struct.pack(
        _HEADER_FORMAT, _MAGIC, documents["start"][0].as_py(), *sizes, coder.table_crc32
    )
    metadata += directory.tobytes() + checkpoints.tobytes()
    return metadata + zlib.crc32(metadata).to_bytes(4, "little") + words.tobytes()


def _decode_documents(content: bytes, coder: RansCoder) -> Iterator[Columns]:
    """Yield the decoded documents of each frame in a file. The file must contain at least one frame."""
    reader = io.BytesIO(content)
    while reader.tell() < max(len(content), 1):
        header = reader.read(struct.calcsize(_HEADER_FORMAT))
        magic, start, n_documents, n_blocks, n_words, table_crc32 = struct.unpack(
            _HEADER_FORMAT, header
        )
        directory_bytes = reader.read(n_documents * _DIRECTORY_DTYPE.itemsize)
        checkpoint_bytes = reader.read(n_blocks * CHECKPOINT.itemsize)
        if magic != _MAGIC or reader.read(4) != zlib.crc32(
            header + directory_bytes + checkpoint_bytes
        ).to_bytes(4, "little"):
            raise ValueError("a frame's head does not match its checksum")
        if table_crc32 != coder.table_crc32:
            raise ValueError("it was encoded with another frequency table")
        directory = np.frombuffer(directory_bytes, _DIRECTORY_DTYPE)
        words = np.frombuffer(reader.read(4 * n_words + 1), "<u4", n_words)
        offsets = lengths_to_offsets(directory["n_tokens"])
        ids = coder.decode(
            np.frombuffer(checkpoint_bytes, CHECKPOINT), words, offsets[-1]
        )
        doc_ids = pa.array(directory["doc_id"].copy(), mask=directory["is_null"].copy())
        yield doc_ids, start + offsets[:-1], np.diff(offsets), binary_array(
            ids, offsets
        )
