"""Helpers for processing text columns as flat byte arrays, in slices small enough to fit in the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline.llm.support.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
)

SLICE_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

Columns = Sequence[pa.Array | np.ndarray | list]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    _, offsets_buffer, data = (
        filled := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges of about ``target_bytes`` bytes, each extended to the end of its last text."""
    return pairwise(run_offsets(text_bytes(texts)[1][:-1] // target_bytes).tolist())


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slice_bounds(batch[column], target_bytes):
            yield batch[start:end]


def map_batches(
    df: DataFrame,
    schema: pa.Schema,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""

    def to_record_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=schema)

    return df.mapInArrow(to_record_batches, from_arrow_schema(schema))


def apply_text_udf(
    text: Column, schema: pa.Schema, func: Callable[[pa.Array], Columns]
) -> Column:
    """Compute one struct per text. ``func`` takes a slice of texts and returns one column per ``schema`` field."""

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(list(func(texts[start:end])), schema=schema)
            for start, end in slice_bounds(texts)
        ]
        return pa.concat_arrays(
            [
                pa.array([], pa.struct(schema)),
                *(batch.to_struct_array() for batch in batches),
            ]
        )

    # Mark the UDF nondeterministic, or Spark would inline and re-evaluate it in every filter on its result.
    return F.arrow_udf(process_texts, from_arrow_schema(schema)).asNondeterministic()(
        text
    )


def with_fields(df: DataFrame, struct: Column, field_names: Sequence[str]) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing existing columns with the same names."""
    return df.withColumn(field_names[0], struct).withColumns(
        {name: F.col(field_names[0])[name] for name in field_names}
    )


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | (
        ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) * np.uint8(0x20)
    )


def find_runs(
    labels: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find maximal runs of one non-zero label within each text. Return their starts, ends and per-text offsets."""
    is_boundary = np.empty(len(labels) + 1, bool)
    is_boundary[1:-1] = labels[1:] != labels[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(labels[bounds[:-1]])
    starts = bounds[nonzero_runs]
    return starts, bounds[nonzero_runs + 1], np.searchsorted(starts, offsets)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``, computed in 8-byte chunks."""
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    chunk_indices = concat_ranges(1, n_tail_chunks)
    chunk_starts = np.repeat(starts[long_spans], n_tail_chunks) + 8 * chunk_indices
    tail_chunks = (
        windows[chunk_starts]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], n_tail_chunks) - chunk_starts, 8)
        ]
    )
    hashes[long_spans] += row_sums(
        mix64(mix64(tail_chunks) + chunk_indices.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(n_tail_chunks),
        np.uint64,
    )
    return hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64


def ngram_hashes(words: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-gram of length ``order`` ending at each hashed word, truncated at the start of its text."""
    hashes = words
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    for _ in range(order - 1):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[text_starts] = GOLDEN_RATIO_64
        hashes = mix64(prefix_hashes) + words
    return hashes
