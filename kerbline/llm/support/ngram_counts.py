"""Look up the corpus-wide count of each n-gram without shuffling one row per occurrence.

Documents are materialized once, in blocks of about a million hashed words. Each block sends its distinct n-grams
and their local counts to shards partitioned by hash range, as one compressed request per shard. Each shard sums
the counts and responds to every request with only the totals, in request order. An n-gram takes at most one entry
per block regardless of its frequency, so there are no hot shards, and nothing is broadcast or collected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline.llm.support.arrays import (
    factorize,
    lengths_to_offsets,
    compress_ints,
    run_offsets,
    decompress_ints,
)
from kerbline.llm.support.storing import materialize
from kerbline.llm.support.texts import (
    Columns,
    is_white_space,
    lower_ascii,
    map_batches,
    find_runs,
    slice_batches,
    span_hashes,
    text_bytes,
)
from kerbline.operators.skew import get_shuffle_partitions

# Document roles. Held-out (SET_ASIDE) documents are counted, but also get counts that exclude all held-out documents.
COUNTED, SET_ASIDE, UNCOUNTED = range(3)

BLOCK_WORDS = 1 << 20

_END_OF_TEXT = np.uint64(1)

# A block id has the source partition id in its high bits and a per-partition sequence number in its low bits.
_SERIAL_BITS = 32

_BLOCK_KEY_FIELDS = {"block": pa.int64(), "role": pa.int32()}
_BLOCK_SCHEMA = pa.schema(
    _BLOCK_KEY_FIELDS
    | {"n_texts": pa.int64(), "n_words": pa.int64(), "doc_ids": pa.list_(pa.int64())}
    | dict.fromkeys(["lengths", "vocabulary", "words"], pa.binary())
)
_COUNT_REQUEST_SCHEMA = pa.schema(
    _BLOCK_KEY_FIELDS
    | {"shard": pa.int32(), "gaps": pa.binary(), "counts": pa.binary()}
)
_COUNT_RESPONSE_SCHEMA = pa.schema(
    _BLOCK_KEY_FIELDS
    | {
        "shard": pa.int32(),
        "all": pa.binary(),
        "rest": pa.binary(),
        "n_distinct": pa.int64(),
    }
)


class Block:
    """A batch of documents with the same ``role``: their ``doc_ids``, 64-bit hashed ``words`` and ``offsets``."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, position: int) -> None:
        (row,) = rows.slice(position, 1).to_pylist()
        self.number = row["block"]
        self.role = row["role"]
        self.doc_ids = row["doc_ids"]
        self.words = decompress_ints(row["vocabulary"], np.uint64).take(
            decompress_ints(row["words"], np.uint32)
        )
        self.offsets = lengths_to_offsets(decompress_ints(row["lengths"], np.uint32))


@dataclass(frozen=True)
class KeyCounts:
    """Materialized corpus counts for the keys that ``keys_of`` extracts from each block."""

    keys_of: Callable[[Block], np.ndarray]
    answers: DataFrame

    def n_distinct(self) -> int:
        return self.answers.agg(F.sum("n_distinct")).first()[0] or 0


class WordBlocks:
    """A materialized table of the words in each ``text``, split on ASCII whitespace and ASCII-lowercased.

    If ``mark_ends`` is set, an end-of-text token that occurs in no text is appended to each one. ``n_texts`` and
    ``n_words`` hold the totals for each role.
    """

    def __init__(
        self,
        docs: DataFrame,
        role: Column,
        mark_ends: bool,
        block_words: int = BLOCK_WORDS,
    ) -> None:
        texts = docs.select(F.col("doc_id").cast("long"), "text", role.alias("role"))
        self._blocks = materialize(
            map_batches(
                texts,
                _BLOCK_SCHEMA,
                lambda batches: _split_into_blocks(batches, mark_ends, block_words),
            )
        )
        self.n_texts, self.n_words = [0, 0, 0], [0, 0, 0]
        partition_id = F.shiftright("block", _SERIAL_BITS)
        sequence_number = F.col("block") % (1 << _SERIAL_BITS)
        max_partition_blocks = 1
        totals = self._blocks.groupBy("role").agg(
            F.sum("n_texts"), F.sum("n_words"), F.max(sequence_number) + 1
        )
        for role_id, n_texts, n_words, n_blocks in totals.collect():
            self.n_texts[role_id], self.n_words[role_id], max_partition_blocks = (
                n_texts,
                n_words,
                max(n_blocks, max_partition_blocks),
            )
        # Scale the partition count with the corpus so that each task handles one shard, or about one block.
        self._shards = max(
            get_shuffle_partitions(docs), sum(self.n_words) // block_words
        )
        self._task_of_block = (
            (partition_id * max_partition_blocks + sequence_number) % self._shards
        ).cast("int")

    def tally(self, key_fn: Callable[[Block], np.ndarray]) -> KeyCounts:
        """Count uniformly distributed 64-bit keys across all blocks except ``UNCOUNTED`` ones."""
        n_shards = np.uint64(self._shards)

        def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in (
                Block(batch, position)
                for batch in batches
                for position in range(len(batch))
            ):
                keys, counts = np.unique(key_fn(block), return_counts=True)
                shard_ids = (keys >> 32) * n_shards >> 32
                shard_slices = [
                    slice(*bounds) for bounds in pairwise(run_offsets(shard_ids))
                ]
                yield (
                    [block.number] * len(shard_slices),
                    [block.role] * len(shard_slices),
                    [int(shard_ids[shard_slice.start]) for shard_slice in shard_slices],
                    [
                        compress_ints(
                            np.diff(keys[shard_slice], prepend=np.uint64(0)), np.uint64
                        )
                        for shard_slice in shard_slices
                    ],
                    [
                        compress_ints(counts[shard_slice], np.uint32)
                        for shard_slice in shard_slices
                    ],
                )

        requests = (
            map_batches(self._blocks, _COUNT_REQUEST_SCHEMA, build_requests)
            .repartitionById(self._shards, "shard")
            .groupBy("shard")
        )
        return KeyCounts(
            key_fn,
            materialize(
                requests.applyInArrow(
                    _resolve_count_requests, from_arrow_schema(_COUNT_RESPONSE_SCHEMA)
                )
            ),
        )

    def map(
        self,
        key_counts: Sequence[KeyCounts],
        schema: pa.Schema,
        block_fn: Callable[[Block, list[np.ndarray]], Columns],
        set_aside: bool = False,
    ) -> DataFrame:
        """Call ``block_fn`` with each block and the corpus counts of its keys, one array per ``key_counts`` entry.

        If ``set_aside`` is set, only held-out blocks are processed, and their counts exclude all held-out blocks.
        """
        key_fns = [entry.keys_of for entry in key_counts]

        def process_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            block, counts = Block(blocks, 0), []
            for kind, key_fn in enumerate(key_fns):
                payloads = (
                    responses.filter(pc.equal(responses["kind"], kind))
                    .sort_by("shard")["totals"]
                    .to_pylist()
                )
                totals = np.concatenate(
                    [
                        np.zeros(0, np.int64),
                        *(decompress_ints(payload, np.int64) for payload in payloads),
                    ]
                )
                counts.append(totals[np.unique(key_fn(block), return_inverse=True)[1]])
            return pa.table(list(block_fn(block, counts)), schema=schema)

        role_filter = F.col("role") == SET_ASIDE if set_aside else F.lit(True)
        columns = [
            "block",
            "shard",
            F.col("rest" if set_aside else "all").alias("totals"),
        ]
        tagged_responses = [
            entry.answers.withColumn("kind", F.lit(kind))
            for kind, entry in enumerate(key_counts)
        ]
        responses = (
            reduce(DataFrame.union, tagged_responses)
            .where(role_filter)
            .select(*columns, "kind")
        )
        cogrouped = self._by_block(self._blocks.where(role_filter)).cogroup(
            self._by_block(responses)
        )
        return cogrouped.applyInArrow(process_block, from_arrow_schema(schema))

    def _by_block(self, df: DataFrame) -> GroupedData:
        partitioned = df.withColumn("task", self._task_of_block).repartitionById(
            self._shards, "task"
        )
        return partitioned.groupBy("task", "block")


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], mark_ends: bool, block_words: int
) -> Iterator[Columns]:
    block_ids = count(TaskContext.get().partitionId() << _SERIAL_BITS)
    buffers = defaultdict(list)

    def flush_block(role: int) -> Columns:
        doc_ids, lengths, hashes = zip(*buffers.pop(role))
        doc_ids, (vocabulary, words) = pa.concat_arrays(doc_ids).to_pylist(), factorize(
            np.concatenate(hashes)
        )
        compressed = (
            compress_ints(np.concatenate(lengths), np.uint32),
            compress_ints(vocabulary, np.uint64),
            compress_ints(words, np.uint32),
        )
        return [
            [value]
            for value in (
                next(block_ids),
                role,
                len(doc_ids),
                len(words),
                doc_ids,
                *compressed,
            )
        ]

    for batch in slice_batches(batches, "text", block_words // 2):
        for role in batch["role"].unique().to_pylist():
            role_batch = batch.filter(pc.equal(batch["role"], role))
            data, offsets = text_bytes(role_batch["text"])
            starts, ends, word_offsets = find_runs(~is_white_space(data), offsets)
            hashes = span_hashes(lower_ascii(data), starts, ends)
            hashes = (
                np.insert(hashes, word_offsets[1:], _END_OF_TEXT)
                if mark_ends
                else hashes
            )
            buffers[role].append(
                (role_batch["doc_id"], np.diff(word_offsets) + mark_ends, hashes)
            )
            if (
                sum(len(lengths) + len(words) for _, lengths, words in buffers[role])
                >= block_words
            ):
                yield flush_block(role)
    yield from map(flush_block, list(buffers))


def _resolve_count_requests(requests: pa.Table) -> pa.Table:
    keys = [
        np.cumsum(decompress_ints(deltas, np.uint64))
        for deltas in requests["gaps"].to_pylist()
    ]
    counts = np.concatenate(
        [
            decompress_ints(counts, np.uint32)
            for counts in requests["counts"].to_pylist()
        ]
    )
    sizes = [len(request_keys) for request_keys in keys]
    roles = requests["role"].to_numpy()
    _, key_indices = factorize(np.concatenate(keys))
    totals, totals_without_holdout = (
        np.bincount(key_indices, counts * np.repeat(is_counted, sizes))
        for is_counted in (roles != UNCOUNTED, roles == COUNTED)
    )
    indices_by_request = np.split(key_indices, lengths_to_offsets(sizes)[1:-1])
    response_columns = (
        [compress_ints(totals[indices], np.int64) for indices in indices_by_request],
        [
            (
                compress_ints(totals_without_holdout[indices], np.int64)
                if role == SET_ASIDE
                else None
            )
            for indices, role in zip(indices_by_request, roles)
        ],
        # Report the shard's number of distinct counted keys in its first response only.
        [np.count_nonzero(totals)] + [0] * (len(indices_by_request) - 1),
    )
    return pa.table(
        [requests["block"], requests["role"], requests["shard"], *response_columns],
        schema=_COUNT_RESPONSE_SCHEMA,
    )
