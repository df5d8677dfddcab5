"""Pack documents into training sequences by concatenating their tokens and splitting into fixed-length windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.support.arrays import binary_array
from kerbline.llm.support.prefix_sums import add_partition_offsets
from kerbline.llm.support.pretokens import CachingEncoder, Vocabulary
from kerbline.llm.support.storing import WorkerSingleton, materialize
from kerbline.llm.support.texts import Columns, map_batches, slice_batches

# Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
ID_TYPE, ID_BYTES = "<u4", 4

STREAM_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def token_stream(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenize each document into ``ids`` ending in ``end_id``, with its ``n_tokens`` and ``start`` in the stream.

    Documents are ordered by ascending ``doc_id``, regardless of input partitioning. The first pass encodes
    them and computes offsets within each partition; the second adds the totals of the preceding partitions.

    Null text is treated as empty and produces only the end id; invalid UTF-8 is replaced with U+FFFD. Null
    ids sort first, rows with the same id are ordered by a hash of their text, and duplicate rows are all
    kept. Other columns are ignored.
    """
    vocabulary = Vocabulary(tokenizer_path)
    encoder = WorkerSingleton(docs.sparkSession, lambda: CachingEncoder(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        batch_start = 0
        for batch in slice_batches(batches, "text"):
            ids, offsets = encoder.get().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield batch["doc_id"], batch_start + offsets[:-1], np.diff(
                offsets
            ), binary_array(ids, offsets)
            batch_start += len(ids)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    sort_keys = ["doc_id", "tiebreak"]
    sorted_texts = (
        texts.withColumn("tiebreak", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoded = map_batches(sorted_texts, STREAM_SCHEMA, encode).withColumn(
        "part", F.spark_partition_id()
    )
    return add_partition_offsets(materialize(encoded), "start", F.col("n_tokens")).drop(
        "total"
    )


def split_into_segments(stream: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """Split the documents of a :func:`token_stream` at sequence boundaries, returning one row per segment.

    A segment has the ``doc_id``, its ``start`` within that document's ``doc_tokens``, its ``length`` and
    ``ids``, and its ``sequence_id`` and ``offset`` in that sequence. Every token belongs to exactly one segment,
    a long document spans as many sequences as needed, and all sequences but the last are full. An empty
    stream has no segments. Requires no shuffle.
    """
    doc_start = F.col("start")
    # Deriving the length from the ids makes Spark fetch them once per document rather than once per segment.
    doc_end = doc_start + (F.length("ids") / ID_BYTES).cast("long")
    window_starts = F.sequence(
        doc_start - doc_start % sequence_length,
        doc_end - 1,
        F.lit(sequence_length).cast("long"),
    )
    segment_start = F.greatest("window", doc_start)
    start = segment_start - doc_start
    length = F.least(F.col("window") + sequence_length, doc_end) - segment_start
    return stream.withColumn("window", F.explode(window_starts)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        F.substring(
            "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
        ).alias("ids"),
        F.col("n_tokens").alias("doc_tokens"),
        F.expr(f"window div {sequence_length}").alias("sequence_id"),
        (segment_start - F.col("window")).alias("offset"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build training rows with ``sequence_id``, padded ``ids``, ``n_padding`` and segment ``boundaries``.

    A short final sequence is padded to the full length, unless its own length is a power of two.
    """
    sorted_segments = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("filled")
    )
    n_padding = F.when(F.bit_count("filled") == 1, 0).otherwise(
        sequence_length - F.col("filled")
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, segment: F.concat(acc, segment["ids"])
    )
    padding = F.unhex(
        F.repeat(
            F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), n_padding.cast("int")
        )
    )
    return sequences.select(
        "sequence_id",
        F.concat(token_ids, padding).alias("ids"),
        n_padding.alias("n_padding"),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )
