"""Exact substring deduplication across a corpus, using suffix arrays of bounded size.

Texts are split into fragments so that identical substrings fall into fragments with the same anchor. Only fragments
with a repeated anchor are fetched, deduplicated and with a copy count. All fragments with the same anchor go into
the same Burrows-Wheeler transform, where interval expansion up to the minimum length finds the repeats.

An anchor group too large for one transform is split recursively with longer anchors. At the last level the anchor
is a whole window and its group is a single fragment, so task size is bounded for any input.

Repeated word sequences are found the same way, after encoding each word as one fixed-width symbol.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.support.arrays import (
    binary_array,
    batch_by_size,
    mix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)
from kerbline.llm.support.burrows_wheeler import MAX_SYMBOLS, repeat_starts
from kerbline.llm.support.fragments import MIN_ANCHOR_BYTES, Fragmenter
from kerbline.llm.support.storing import materialize, materialize_with_cleanup
from kerbline.llm.support.texts import (
    Columns,
    is_white_space,
    map_batches,
    find_runs,
    slice_batches,
    span_hashes,
    text_bytes,
)
from kerbline.operators.skew import join_dimension, get_shuffle_partitions

# Each join key is a pair of hashes: id and text for a document, anchor and content for a fragment.
_TEXT = ["major", "minor"]
_FRAGMENT = ["anchor", "content"]

_ENCODED_SCHEMA = pa.schema(
    dict.fromkeys([*_TEXT, "copies"], pa.int64()) | {"text": pa.binary()}
)
_FRAGMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        [*_TEXT, "start", "size", "stretch", "copies", *_FRAGMENT], pa.int64()
    )
)
_FRAGMENT_BYTES_SCHEMA = pa.schema(
    dict.fromkeys([*_FRAGMENT, "copies"], pa.int64()) | {"text": pa.binary()}
)
_FRAGMENT_RANGE_SCHEMA = pa.schema(
    dict.fromkeys([*_FRAGMENT, "from", "to"], pa.int64())
)
_TEXT_RANGE_SCHEMA = pa.schema(dict.fromkeys([*_TEXT, "from", "to"], pa.int64()))
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_MERGED_SPANS_SCHEMA = pa.schema(
    dict.fromkeys(_TEXT, pa.int64()) | {"spans": pa.list_(_SPAN_TYPE)}
)

_ADDED_COLUMNS = ("spans", "n_removed", "kept_bytes", "kept_text")

_CUT_BYTES, _TRANSFORM_BYTES = 1 << 16, 1 << 18

_BYTE = np.dtype("u1")
_WORD_CODE = np.dtype("<u4")


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    max_group_bytes: int = 1 << 19,
    min_words: int | None = None,
    report_words: int | None = None,
) -> DataFrame:
    """Remove from each ``text`` every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    All occurrences count, including overlapping ones within a document, but matches never cross documents.
    Adds ``spans`` (the maximal repeated byte ranges, with ``start`` and exclusive ``end``), ``n_removed``
    (their total length), ``kept_bytes`` (the remaining bytes) and ``kept_text`` (the remaining text, without
    any character split by a span boundary). ``max_group_bytes`` affects speed and memory only.

    If ``min_words`` is set, repeated sequences of that many words are also removed, regardless of their byte
    length or the ASCII whitespace separating them. Adjacent words of such sequences are removed together with
    the whitespace between them. Words are compared by 32-bit hashes.

    If ``report_words`` is set, repeated sequences of that many words are reported without affecting removal. An
    extra ``passages`` column holds their maximal ranges, with ``start`` and exclusive ``end`` as word offsets.

    A null text is treated as empty, but its ``kept_text`` stays null. Duplicate rows count as repeats of each
    other and each get an output row. Ids may be null or duplicated, and empty input gives empty output. Other
    columns pass through, except that any with the same name as an added column is replaced.
    """

    def compute_spans() -> DataFrame:
        ranges = _find_repeated_ranges(
            texts, _BYTE, min_bytes, _anchor_lengths(min_bytes), max_group_bytes
        )
        if min_words is not None:
            word_spans = materialize_with_cleanup(
                docs.sparkSession,
                partial(_find_repeated_word_spans, texts, min_words, max_group_bytes),
            )
            ranges = ranges.unionByName(materialize(_to_byte_ranges(texts, word_spans)))
        return _merge_ranges(ranges)

    if (
        not MIN_ANCHOR_BYTES
        <= min_bytes
        < max_group_bytes
        <= (upper_bound := MAX_SYMBOLS - _TRANSFORM_BYTES)
    ):
        raise ValueError(
            f"expected {MIN_ANCHOR_BYTES} <= min_bytes < max_group_bytes <= {upper_bound}"
        )
    for name, n_words in (("min_words", min_words), ("report_words", report_words)):
        if (
            n_words is not None
            and not MIN_ANCHOR_BYTES <= n_words * _WORD_CODE.itemsize < max_group_bytes
        ):
            raise ValueError(
                f"expected {MIN_ANCHOR_BYTES} <= {_WORD_CODE.itemsize} * {name} < max_group_bytes"
            )
    keyed_docs = docs.select(
        F.xxhash64("doc_id"), F.xxhash64("text"), F.struct("*")
    ).toDF(*_TEXT, "row")
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    texts = keyed_docs.select(
        *_TEXT, F.lit(1).cast("long").alias("copies"), text.alias("text")
    )
    docs_with_spans = keyed_docs.join(
        materialize_with_cleanup(docs.sparkSession, compute_spans), _TEXT, "left"
    )

    spans = F.coalesce("spans", F.array())
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    kept_text = F.when(
        F.col("row.text").isNotNull(), _remove_spans(text, spans, as_text=True)
    )
    added_columns = dict(
        zip(
            _ADDED_COLUMNS,
            (spans, n_removed, _remove_spans(text, spans, as_text=False), kept_text),
        )
    )
    if report_words is not None:
        reported_spans = materialize_with_cleanup(
            docs.sparkSession,
            partial(_find_repeated_word_spans, texts, report_words, max_group_bytes),
        )
        docs_with_spans = docs_with_spans.join(
            reported_spans.select(
                *_TEXT, F.transform("spans", _to_word_range).alias("passages")
            ),
            _TEXT,
            "left",
        )
        added_columns["passages"] = F.coalesce("passages", F.array())
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    ]
    return docs_with_spans.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in added_columns.items()),
    )


def _anchor_lengths(window: int) -> list[int]:
    """Return the anchor length for each recursion level."""
    return sorted(
        {max(window * quarters // 4, MIN_ANCHOR_BYTES) for quarters in (1, 3, 4)}
    )


def _find_repeated_word_spans(
    texts: DataFrame, min_words: int, max_group_bytes: int
) -> DataFrame:
    """Return the ``spans`` of each text's word codes covered by repeated sequences of ``min_words`` words."""

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            starts, ends, word_offsets = find_runs(~is_white_space(data), offsets)
            codes = (mix64(span_hashes(data, starts, ends)) >> 32).astype(_WORD_CODE)
            yield batch["major"], batch["minor"], batch["copies"], binary_array(
                codes, word_offsets
            )

    encoded_texts = materialize(map_batches(texts, _ENCODED_SCHEMA, encode_words))
    window = min_words * _WORD_CODE.itemsize
    return _merge_ranges(
        _find_repeated_ranges(
            encoded_texts, _WORD_CODE, window, _anchor_lengths(window), max_group_bytes
        )
    )


def _to_word_range(span: Column) -> Column:
    """Convert a span of word codes to a range of word offsets."""
    return F.struct(
        *(
            (span[name] / _WORD_CODE.itemsize).cast("long").alias(name)
            for name in ("start", "end")
        )
    )


def _to_byte_ranges(texts: DataFrame, word_spans: DataFrame) -> DataFrame:
    """Convert spans of word codes to byte ranges in the original text."""

    def compute_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            starts, ends, word_offsets = find_runs(~is_white_space(data), offsets)
            text_idx = row_indices(
                lengths_to_offsets(batch["spans"].value_lengths().to_numpy())
            )
            span_starts, span_ends = (
                field.to_numpy() for field in batch["spans"].flatten().flatten()
            )
            first_word = span_starts // _WORD_CODE.itemsize
            last_word = span_ends // _WORD_CODE.itemsize - 1
            keys = (batch[name].take(text_idx) for name in _TEXT)
            yield *keys, starts[word_offsets[text_idx] + first_word] - offsets[
                text_idx
            ], ends[word_offsets[text_idx] + last_word] - offsets[text_idx]

    return map_batches(
        texts.select(*_TEXT, "text").join(word_spans, _TEXT).dropDuplicates(_TEXT),
        _TEXT_RANGE_SCHEMA,
        compute_byte_ranges,
    )


def _find_repeated_ranges(
    texts: DataFrame,
    symbol_dtype: np.dtype,
    window: int,
    anchor_lengths: Sequence[int],
    max_group_bytes: int,
) -> DataFrame:
    """Return possibly overlapping byte ranges (``from``, ``to``) that cover the repeated windows of each text."""
    occurrences = materialize(
        map_batches(
            texts,
            _FRAGMENT_SCHEMA,
            partial(
                _split_into_fragments,
                window=window,
                anchor_bytes=anchor_lengths[0],
                unit=symbol_dtype.itemsize,
            ),
        )
    )
    repeated_anchors = (
        occurrences.groupBy("anchor")
        .agg(F.sum("copies").alias("n"))
        .where(F.col("n") > 1)
        .select("anchor")
    )
    candidates = materialize(
        join_dimension(occurrences, repeated_anchors, ["anchor"], "left_semi")
    )
    location_aggs = [F.first(name).alias(name) for name in (*_TEXT, "start", "size")]
    distinct_fragments = materialize(
        candidates.groupBy(*_FRAGMENT).agg(
            F.sum("copies").alias("copies"), *location_aggs
        )
    )
    fragments = _fetch_fragment_bytes(texts, distinct_fragments)

    group_sizes = distinct_fragments.groupBy("anchor").agg(
        F.sum(F.col("size") + 1).alias("load")
    )
    skewed_anchors = materialize(
        group_sizes.where(F.col("load") > max_group_bytes).select("anchor")
    )
    if skewed_anchors.isEmpty():
        fragment_ranges = _find_fragment_repeats(fragments, symbol_dtype, window)
    else:
        fragments = materialize(fragments)
        skewed_fragments = materialize(
            join_dimension(fragments, skewed_anchors, ["anchor"], "left_semi").toDF(
                *texts.columns
            )
        )
        fragment_ranges = _find_fragment_repeats(
            join_dimension(fragments, skewed_anchors, ["anchor"], "left_anti"),
            symbol_dtype,
            window,
        )
        fragment_ranges = fragment_ranges.union(
            _find_repeated_ranges(
                skewed_fragments,
                symbol_dtype,
                window,
                anchor_lengths[1:],
                max_group_bytes,
            )
        )
    start = F.col("start")
    text_range = (start + F.col("from")).alias("from"), (
        start + F.col("stretch") + F.col("to")
    ).alias("to")
    return join_dimension(
        candidates, materialize(fragment_ranges), _FRAGMENT, "inner"
    ).select(*_TEXT, *text_range)


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int, unit: int
) -> Iterator[Columns]:
    fragmenter = Fragmenter(window, anchor_bytes, unit)

    def iter_chunks() -> Iterator[list[np.ndarray]]:
        for batch in slice_batches(batches, "text", _CUT_BYTES):
            for fragments in fragmenter.cut(*text_bytes(batch["text"])):
                major, minor, copies = (
                    batch[name].to_numpy()[fragments.text]
                    for name in (*_TEXT, "copies")
                )
                yield [
                    major,
                    minor,
                    fragments.start,
                    fragments.size,
                    fragments.stretch,
                    copies * fragments.copies,
                    fragments.anchor,
                    fragments.content,
                ]

    for chunks in batch_by_size(
        iter_chunks(), lambda columns: len(columns[0]) + 1, 1 << 14
    ):
        yield [np.concatenate(column) for column in zip(*chunks)]


def _fetch_fragment_bytes(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Fetch the bytes of each requested fragment. Requests are grouped by text to avoid copying it per fragment."""

    def extract_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for text, requests in zip(batch["text"], batch["requests"]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for offset in range(0, len(requests), 1024):
                    *metadata, starts, sizes = (
                        column.to_numpy()
                        for column in requests.values[offset:][:1024].flatten()
                    )
                    yield *metadata, binary_array(
                        data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
                    )

    def extract_and_rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunks in batch_by_size(
            extract_fragments(batches), lambda columns: len(columns[0]), 4096
        ):
            *metadata, fragments = zip(*chunks)
            yield *map(np.concatenate, metadata), pa.concat_arrays(fragments)

    requests = F.collect_list(F.struct(*_FRAGMENT, "copies", "start", "size")).alias(
        "requests"
    )
    texts_with_requests = (
        texts.select(*_TEXT, "text")
        .join(locations.groupBy(*_TEXT).agg(requests), _TEXT)
        .dropDuplicates(_TEXT)
    )
    return map_batches(texts_with_requests, _FRAGMENT_BYTES_SCHEMA, extract_and_rebatch)


def _find_fragment_repeats(
    fragments: DataFrame, symbol_dtype: np.dtype, window: int
) -> DataFrame:
    """Return the byte ranges of each fragment covered by repeated windows."""
    unit = symbol_dtype.itemsize
    length = window // symbol_dtype.itemsize

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in slice_batches(batches, "text")
        )
        groups = (list(group) for _, group in groupby(rows, itemgetter(0)))
        for group_batch in batch_by_size(
            groups,
            lambda group: sum(len(row[-1]) + 1 for row in group),
            _TRANSFORM_BYTES,
        ):
            anchors, contents, copies, texts = zip(*chain.from_iterable(group_batch))
            data = np.frombuffer(b"".join(texts), symbol_dtype)
            offsets = lengths_to_offsets([len(text) // unit for text in texts])
            is_repeated = repeat_starts(data, offsets, length)
            # Fragments were deduplicated, so every window of a fragment with multiple copies is a repeat.
            is_repeated[
                concat_ranges(
                    offsets[:-1],
                    (np.array(copies) > 1) * (np.diff(offsets) - length + 1),
                )
            ] = True
            starts, ends, range_offsets = find_runs(is_repeated, offsets)
            fragment_idx = row_indices(range_offsets)
            byte_ranges = (starts - offsets[fragment_idx]) * unit, (
                ends - offsets[fragment_idx] + length - 1
            ) * unit
            yield np.array(anchors)[fragment_idx], np.array(contents)[
                fragment_idx
            ], *byte_ranges

    by_anchor = fragments.repartition(
        get_shuffle_partitions(fragments), "anchor"
    ).sortWithinPartitions("anchor")
    return map_batches(
        by_anchor.select(_FRAGMENT_BYTES_SCHEMA.names),
        _FRAGMENT_RANGE_SCHEMA,
        find_repeats,
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges. Identical ranges from duplicate rows are deduplicated."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            # Put the row index in the high 32 bits so that a single sweep merges the ranges of all texts.
            base_offsets = batch["ranges"].value_parent_indices().to_numpy() << 32
            starts, ends = (
                np.sort(base_offsets + field.to_numpy())
                for field in batch["ranges"].flatten().flatten()
            )
            is_span_start = np.append(True, starts[1:] > ends[:-1])
            starts = starts[is_span_start]
            ends = ends[np.roll(is_span_start, -1)]
            spans = pa.StructArray.from_arrays(
                [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], fields=list(_SPAN_TYPE)
            )
            span_offsets = np.searchsorted(starts >> 32, np.arange(len(batch) + 1))
            yield batch["major"], batch["minor"], pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), spans
            )

    ranges_by_text = ranges.groupBy(*_TEXT).agg(
        F.collect_set(F.struct("from", "to")).alias("ranges")
    )
    return map_batches(ranges_by_text, _MERGED_SPANS_SCHEMA, merge)


def _remove_spans(text: Column, spans: Column, as_text: bool) -> Column:
    def remove_from_text(
        text: pa.Scalar, starts: list[int], ends: list[int]
    ) -> bytes | str:
        data = text.as_py()
        parts = [data[start:end] for start, end in zip([0, *ends], [*starts, None])]
        return (
            "".join(part.decode(errors="ignore") for part in parts)
            if as_text
            else b"".join(parts)
        )

    def remove_from_batch(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        arrow_type = pa.string() if as_text else pa.binary()
        return pa.array(
            map(remove_from_text, texts, starts.to_pylist(), ends.to_pylist()),
            arrow_type,
            size=len(texts),
        )

    return F.arrow_udf(remove_from_batch, "string" if as_text else "binary")(
        text, spans["start"], spans["end"]
    )
