"""Exact token counts using a two-tier map-side lookup.

A text's token count is the sum of its pre-tokens' counts. Frequent pre-tokens are looked up in a compact
broadcast table and the rest in a per-worker cache, so neither texts nor pre-tokens are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.support.arrays import binary_array, batch_by_size, row_sums
from kerbline.llm.support.pretokens import (
    MISSING,
    CachingEncoder,
    HashTable,
    Vocabulary,
    pretoken_keys,
)
from kerbline.llm.support.storing import WorkerSingleton
from kerbline.llm.support.texts import (
    Columns,
    map_batches,
    apply_text_udf,
    slice_batches,
    text_bytes,
    with_fields,
)
from kerbline.operators.skew import get_shuffle_partitions

_COUNT_SCHEMA = pa.schema({"n_tokens": pa.int64()})
_SUMMARY_SCHEMA = pa.schema(
    {"pretokens": pa.list_(pa.binary()), "counts": pa.list_(pa.int64())}
)

_COUNT_BATCH_BYTES = 4 << 20


def build_token_count_lookup(
    docs_df: DataFrame, tokenizer_path: str, table_size: int = 1 << 16
) -> HashTable:
    """Build a token count lookup table for the ``table_size`` most frequent pre-tokens, at 24 bytes per entry.

    Each task aggregates its texts into one summary of at most ``table_size`` entries, and the summaries are
    merged in two stages. The table only affects performance, so it can be reused across corpora.
    """
    spark = docs_df.sparkSession
    vocabulary = Vocabulary(tokenizer_path)
    worker_vocabulary = WorkerSingleton(spark, lambda: vocabulary)

    def count_pretokens(batch: pa.RecordBatch) -> list[pa.Array]:
        data, bounds, _ = worker_vocabulary.get().cut(batch["text"])
        return pc.value_counts(binary_array(data, bounds)).flatten()

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _merge_top_counts(
            map(count_pretokens, slice_batches(batches, "text", _COUNT_BATCH_BYTES)),
            table_size,
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _merge_top_counts(
            ([column.flatten() for column in batch.columns] for batch in batches),
            table_size,
        )

    summaries_df = map_batches(
        docs_df.select(F.make_valid_utf8("text").alias("text")),
        _SUMMARY_SCHEMA,
        summarize_partition,
    )
    for n_partitions in (math.isqrt(get_shuffle_partitions(docs_df)), 1):
        summaries_df = map_batches(
            summaries_df.repartition(n_partitions), _SUMMARY_SCHEMA, merge_summaries
        )
    data, bounds = text_bytes(
        summaries_df.toArrow()["pretokens"].combine_chunks().flatten()
    )
    keys = pretoken_keys(data, bounds)
    table = HashTable(table_size, np.int32)
    table.put(
        keys,
        CachingEncoder(vocabulary, table_size).look_up(
            data, bounds[:-1], bounds[1:], keys
        )[1],
    )
    return table


def _merge_top_counts(
    partial_counts: Iterable[list[pa.Array]], top_k: int
) -> Iterator[Columns]:
    """Merge partial pre-token counts into one row, periodically pruning to the ``top_k`` most frequent."""
    summary = [pa.array([], pa.binary()), pa.array([], pa.int64())]
    for batch in batch_by_size(
        partial_counts, lambda counts: len(counts[0]), 8 * top_k
    ):
        combined = pa.concat_tables(
            pa.table(counts, names=["pretoken", "count"])
            for counts in [summary, *batch]
        )
        totals = combined.group_by("pretoken", use_threads=False).aggregate(
            [("count", "sum")]
        )
        # Leave long pre-tokens to the worker caches so that summaries are also bounded in bytes.
        short_pretokens = totals.filter(
            pc.less_equal(pc.binary_length(totals["pretoken"]), 64)
        )
        top_pretokens = short_pretokens.sort_by([("count_sum", "descending")])[:top_k]
        summary = [
            top_pretokens["pretoken"].combine_chunks(),
            top_pretokens["count_sum"].combine_chunks(),
        ]
    if len(summary[0]):
        yield [pa.ListArray.from_arrays([0, len(column)], column) for column in summary]


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    lookup_table: HashTable | None = None,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` columns, computed from each row's full ``text``.

    Counts match the tokenizer's, without added special tokens, truncation or padding. ``lookup_table`` must
    come from :func:`build_token_count_lookup` with the same tokenizer; passing it saves a scan of the texts.

    Null or empty texts have zero bytes and tokens, and invalid UTF-8 is tokenized as U+FFFD. Duplicate rows
    are each counted, and empty input returns an empty DataFrame. Existing columns with the three output
    names are overwritten; all others pass through unchanged, including nulls.
    """
    vocabulary = Vocabulary(tokenizer_path)
    lookup_table = lookup_table or build_token_count_lookup(docs_df, tokenizer_path)
    lookup_tiers = WorkerSingleton(
        docs_df.sparkSession, lambda: (lookup_table, CachingEncoder(vocabulary))
    )

    def count_batch_tokens(texts: pa.Array) -> Columns:
        table, encoder = lookup_tiers.get()
        data, bounds, text_offsets = encoder.vocabulary.cut(texts)
        keys = pretoken_keys(data, bounds)
        token_counts = table.get(keys)
        misses = np.flatnonzero(token_counts == MISSING)
        token_counts[misses] = encoder.look_up(
            data, bounds[misses], bounds[misses + 1], keys[misses]
        )[1]
        return [row_sums(token_counts, text_offsets)]

    byte_counts_df = docs_df.withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    )
    token_counts_df = with_fields(
        byte_counts_df,
        apply_text_udf(F.make_valid_utf8("text"), _COUNT_SCHEMA, count_batch_tokens),
        _COUNT_SCHEMA.names,
    )
    return token_counts_df.withColumn("over_limit", F.col("n_tokens") > max_tokens)
