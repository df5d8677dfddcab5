"""Detect exact and approximate matches of benchmark passages in documents using the q-gram lemma.

If a passage of m characters is within k edits of a document substring, the two share at least
m + 1 - q (k + 1) q-grams, all on k + 1 adjacent diagonals of their alignment (Jokinen and Ukkonen, 1991).
Shared q-grams are therefore counted per item in a band around each diagonal. Where the count reaches this threshold,
each run of hits is extended in both directions, one edit at a time (Ukkonen, 1985), which covers all passage offsets
and lengths at once. The filter has no false negatives, and alignment removes all false positives.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.support.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    run_offsets,
)
from kerbline.llm.support.prefix_sums import running_totals
from kerbline.llm.support.storing import WorkerSingleton, materialize
from kerbline.llm.support.texts import Columns, apply_text_udf, find_runs, span_hashes

log = logging.getLogger(__name__)

_LEAK_TYPE = pa.struct(dict.fromkeys(["item_id", "start", "end", "edits"], pa.int64()))
_LEAKS_SCHEMA = pa.schema({"leaks": pa.list_(_LEAK_TYPE)})

_SPACE = ord(" ")
_WORD = re.compile(r"[^\W_]+")

# Batch sizes for sorting q-gram hits and computing alignment cells.
_HITS_AT_ONCE, _CELLS_AT_ONCE = 1 << 19, 1 << 20

# Extend a leak by another edit only if that aligns more than this many characters, which is rare in unrelated text.
_LETTERS_PER_EDIT = 3


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for detecting benchmark leaks.

    A passage is any substring of an item with at least ``passage_chars`` characters (about 13 words by default); a
    shorter item is a single passage. A passage leaks if its edit distance to a document substring is at most
    ``edit_percent`` percent of its length and less than its length divided by ``q``. Items shorter than ``min_chars``
    require an exact, whole-word match. Those that also have fewer than ``min_words`` words are skipped because they
    would match by chance.
    """

    passage_chars: int = 60
    edit_percent: int = 10
    q: int = 8
    min_chars: int = 30
    min_words: int = 3

    def __post_init__(self) -> None:
        if (
            not 1 <= self.q <= self.min_chars <= self.passage_chars < 4096
            or self.edit_percent < 0
        ):
            raise ValueError(
                "expected 1 <= q <= min_chars <= passage_chars < 4096 and edit_percent >= 0"
            )
        if self.min_words < 1:
            raise ValueError("expected min_words >= 1")

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(length * self.edit_percent // 100, length // self.q - 1)

    def skips(self, text: str) -> bool:
        words = _WORD.findall(text)
        return len(words) < self.min_words and len(" ".join(words)) < self.min_chars


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = 1 << 21,
) -> DataFrame:
    """Add ``leaks`` (the spans of the full ``text`` that match a benchmark item) and a ``contaminated`` flag.

    Before matching, texts are lowercased and each run of non-alphanumeric characters is collapsed to one
    space. Each leak holds the ``item_id``, ``start`` and exclusive ``end`` code point offsets into the original
    text, and the minimum ``edits`` over the item's passages in that span. Overlapping passages are merged.

    Documents are never shuffled. The benchmark is broadcast in blocks of ``block_chars`` plus at most one
    item, with one pass over the documents per block. The number of skipped items is logged as a warning.

    Null and empty texts in either table never match. Duplicate items count once, and duplicate documents
    each get a result. Unused edit budget does not extend a leak into unrelated text. An empty benchmark
    flags no documents. Existing ``leaks`` and ``contaminated`` columns are overwritten; all others pass through.
    """
    skipped_items = set()
    for block_idx, items in enumerate(_blocks(benchmark, block_chars)):
        skipped_items.update(
            (item["item_id"], item["text"])
            for item in items.to_pylist()
            if config.skips(item["text"])
        )
        leaks = _search_leaks(
            WorkerSingleton(docs.sparkSession, partial(_PassageIndex, items, config))
        )
        docs = (
            materialize(docs).withColumn("leaks", F.concat("leaks", leaks))
            if block_idx
            else docs.withColumn("leaks", leaks)
        )
    if skipped_items:
        message = "Skipped %d benchmark items of under %d characters and under %d words"
        log.warning(message, len(skipped_items), config.min_chars, config.min_words)
    return docs.withColumns(
        {"leaks": F.sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )


def _search_leaks(index: WorkerSingleton[_PassageIndex]) -> Column:
    return apply_text_udf(
        F.make_valid_utf8("text"),
        _LEAKS_SCHEMA,
        lambda texts: index.get().search(texts),
    )["leaks"]


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[pa.Table]:
    items_df = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items_df = items_df.withColumn("size", F.length("text")).where(F.col("size") > 0)
    if (items_df.agg(F.sum("size")).first()[0] or 0) <= block_chars:
        yield items_df.toArrow()
        return
    blocks_df = running_totals(items_df, ["item_id", "text"], "size").withColumn(
        "block", F.expr(f"before div {block_chars}")
    )
    for (block_id,) in blocks_df.select("block").distinct().collect():
        yield blocks_df.where(F.col("block") == block_id).toArrow()


class _ExactMatchIndex:
    """Index of short items that require an exact match, keyed by a hash of their leading words."""

    def __init__(
        self,
        chars: np.ndarray,
        item_starts: np.ndarray,
        item_ends: np.ndarray,
        config: MatchConfig,
    ) -> None:
        self._n_words = config.min_words
        self._sizes = {}
        self._items = {}
        starts, ends, hashes = self._openings(chars)
        items = np.searchsorted(item_starts, starts, "right") - 1
        should_index = (
            (starts == item_starts[items])
            & (ends <= item_ends[items])
            & (item_ends[items] - starts < config.min_chars)
        )
        for item, prefix_hash in zip(
            items[should_index].tolist(), hashes[should_index].tolist()
        ):
            item_chars = chars[item_starts[item] : item_ends[item]]
            self._sizes.setdefault(prefix_hash, set()).add(len(item_chars))
            self._items.setdefault(item_chars.tobytes(), []).append(item)
        self._known = np.array(sorted(self._sizes), np.uint64)

    def search(self, chars: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, end, item, edits)`` for each exact match; ``edits`` is always zero."""
        if not self._items:
            return
        starts, _, hashes = self._openings(chars)
        is_indexed = (
            self._known.take(np.searchsorted(self._known, hashes), mode="clip")
            == hashes
        )
        for start, prefix_hash in zip(
            starts[is_indexed].tolist(), hashes[is_indexed].tolist()
        ):
            for end in (start + size for size in self._sizes[prefix_hash]):
                if (items := self._items.get(chars[start:end].tobytes())) and chars[
                    end
                ] <= _SPACE:
                    yield from ((start, end, item, 0) for item in items)

    def _openings(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and hash of each window of ``min_words`` words. Collisions only add comparisons."""
        starts, ends, _ = find_runs(chars > _SPACE, np.array([0, len(chars)]))
        ends = ends[self._n_words - 1 :]
        starts = starts[: len(ends)]
        return starts, ends, span_hashes(chars.astype(np.uint8), starts, ends)


class _PassageIndex:
    """Inverted index from q-grams to their positions in one block of benchmark items."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        self._q, self._budget = config.q, config.budget
        # If a passage of twice the minimum length matches, so does one half, so these lengths bound the edit budget.
        lengths = np.arange(2 * config.passage_chars)
        self._slack = int(self._budget(lengths[-1]))
        # Batch overlap: a match this long already has enough hits that more cannot change the filter result.
        self._margin = config.passage_chars + 2 * self._q * self._slack
        self._alphabet = np.zeros(0x110000, np.uint32)

        chars, _, self._firsts, self._ends = self._normalised(
            items["text"].combine_chunks()
        )
        self._short_items = _ExactMatchIndex(chars, self._firsts, self._ends, config)
        # Pad items with ones so that their padding never matches the zero padding around documents.
        self._letters = np.maximum(chars, 1)
        self._item_ids = items["item_id"].to_pylist()
        item_lengths = self._ends - self._firsts
        self._shortest = np.minimum(item_lengths, config.passage_chars)
        min_hits = lengths + 1 - self._q * (self._budget(lengths) + 1)
        min_hits[config.passage_chars] = min_hits[config.passage_chars :].min()
        self._needed = min_hits[self._shortest]

        n_qgrams = np.where(
            item_lengths < config.min_chars, 0, item_lengths - self._q + 1
        )
        self._slot_bits = min(int(n_qgrams.sum()).bit_length() + 4, 23)
        positions = concat_ranges(self._firsts, n_qgrams)
        slots = self._slots(self._letters)[positions]
        self._listed = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._is_used = np.diff(self._listed) > 0
        order = np.argsort(slots)
        self._places = positions[order]
        self._items = row_indices(lengths_to_offsets(n_qgrams))[order]

    def search(self, texts: pa.Array) -> Columns:
        chars, positions, text_starts, text_ends = self._normalised(texts)
        matches = [
            match
            for seeds in self._filter(chars)
            for match in zip(*self._align(chars, *seeds))
        ]
        matches.extend(self._short_items.search(chars))
        leaks = [[] for _ in range(len(texts))]
        latest_leaks = {}
        for start, end, item, edits in sorted(matches):
            text_idx = np.searchsorted(text_starts, end) - 1
            item_id = self._item_ids[item]
            start = positions[max(start, text_starts[text_idx])]
            end = positions[min(end, text_ends[text_idx]) - 1] + 1
            if (leak := latest_leaks.get((text_idx, item_id))) and start <= leak["end"]:
                leak.update(end=max(end, leak["end"]), edits=min(edits, leak["edits"]))
            else:
                latest_leaks[text_idx, item_id] = {
                    "item_id": item_id,
                    "start": start,
                    "end": end,
                    "edits": edits,
                }
                leaks[text_idx].append(latest_leaks[text_idx, item_id])
        return [leaks]

    def _normalised(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated normalised characters, their original positions, and each text's start and end.

        Each text is padded with enough zeros that an alignment cannot cross or read past the padding.
        """
        pad_width = self._slack + self._q
        strings = texts.fill_null("").to_pylist()
        code_points = np.frombuffer(
            (" " * pad_width).join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        )
        chars = self._alphabet.take(code_points)
        if len(unmapped := np.flatnonzero(chars == 0)):
            for char in map(chr, np.unique(code_points[unmapped])):
                self._alphabet[ord(char)] = (
                    ord(char.lower()[0]) if char.isalnum() else _SPACE
                )
            chars[unmapped] = self._alphabet[code_points[unmapped]]
        raw_starts = (
            lengths_to_offsets([len(text) + pad_width for text in strings]) + pad_width
        )
        chars[raw_starts[:, None] - np.arange(1, pad_width + 1)] = 0
        positions = np.flatnonzero((chars != _SPACE) | np.roll(chars > _SPACE, 1))
        chars = chars[positions]
        starts = np.searchsorted(positions, raw_starts)
        ends = starts[1:] - pad_width
        ends -= chars[ends - 1] == _SPACE
        chars[ends] = 0
        positions[pad_width:] -= np.repeat(raw_starts[:-1], np.diff(starts))
        return chars, positions, starts[:-1], ends

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. A collision adds a false hit, which at worst costs an extra alignment."""
        hashes = np.zeros(len(chars) - self._q + 1, np.uint32)
        for shift in range(self._q):
            hashes += chars[shift : shift + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return (hashes >> (32 - self._slot_bits)).astype(np.int64)

    def _filter(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of seeds: the first hit of each run whose diagonal band meets the q-gram threshold.

        Each seed holds the item index, the item and text positions, and the band's hit count above the threshold.
        """
        slots = self._slots(chars)
        hit_pos = np.flatnonzero(self._is_used[slots])
        posting_starts = self._listed[slots[hit_pos]]
        counts = self._listed[slots[hit_pos] + 1] - posting_starts
        batch_size = max(_CELLS_AT_ONCE // (self._slack + 1) ** 2, 1)
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(counts)[:-1] // _HITS_AT_ONCE)
        ):
            window = slice(max(start - self._margin, 0), end + self._margin)
            postings = concat_ranges(posting_starts[window], counts[window])
            text_pos = np.repeat(hit_pos[window], counts[window])
            items = self._items[postings]
            item_pos = self._places[postings]
            in_batch = (hit_pos[start] <= text_pos) & (text_pos <= hit_pos[end - 1])
            is_run_start = in_batch & (
                self._letters[item_pos - 1] != chars[text_pos - 1]
            )
            diagonals = (items << 32) + text_pos - item_pos
            order = np.argsort(diagonals)
            sorted_diagonals = diagonals[order]
            hits = order[is_run_start[order]]
            band_starts, band_ends = np.searchsorted(
                sorted_diagonals, diagonals[hits] + [[-self._slack], [self._slack + 1]]
            )
            surplus = band_ends - band_starts - self._needed[items[hits]]
            hits = hits[surplus >= 0]
            surplus = surplus[surplus >= 0]
            seeds = np.stack([items[hits], item_pos[hits], text_pos[hits], surplus])
            for offset in range(0, len(hits), batch_size):
                yield seeds[:, offset : offset + batch_size]

    def _align(
        self,
        chars: np.ndarray,
        items: np.ndarray,
        item_pos: np.ndarray,
        text_pos: np.ndarray,
        surplus: np.ndarray,
    ) -> list[list[int]]:
        """Return the start, end, item and minimum edits for each seed in a passage that is within its edit budget."""
        run_len = self._agreement(chars, item_pos, text_pos, 1)
        item_left, text_left = self._extend(
            chars,
            item_pos - 1,
            text_pos - 1,
            item_pos - self._firsts[items],
            surplus,
            -1,
        )
        item_right, text_right = self._extend(
            chars,
            item_pos + run_len,
            text_pos + run_len,
            self._ends[items] - item_pos - run_len,
            surplus,
            1,
        )
        seeds = np.flatnonzero(
            (run_len >= self._q)
            & (item_left[-1] + run_len + item_right[-1] >= self._shortest[items])
        )

        # One row per split of the edits between the left and right extensions, and one column per seed.
        left_edits, total_edits = np.triu_indices(self._slack + 1)
        right_edits = total_edits - left_edits
        edits = total_edits[:, None]
        lengths = (
            item_left[:, seeds][left_edits]
            + run_len[seeds]
            + item_right[:, seeds][right_edits]
        )
        is_match = (lengths >= self._shortest[items[seeds]]) & (
            edits <= self._budget(lengths)
        )
        best_split = np.where(
            is_match, lengths - _LETTERS_PER_EDIT * edits, -np.inf
        ).argmax(axis=0)
        starts = text_pos[seeds] - text_left[left_edits[best_split], seeds]
        ends = (
            text_pos[seeds]
            + run_len[seeds]
            + text_right[right_edits[best_split], seeds]
        )
        starts = starts + (chars[starts] == _SPACE)
        ends = ends - (chars[ends - 1] == _SPACE)
        candidates = (
            starts,
            ends,
            items[seeds],
            np.where(is_match, edits, self._slack).min(axis=0),
        )
        return [values[is_match.any(axis=0)].tolist() for values in candidates]

    def _extend(
        self,
        chars: np.ndarray,
        item_pos: np.ndarray,
        text_pos: np.ndarray,
        remaining_chars: np.ndarray,
        surplus: np.ndarray,
        direction: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest aligned item length and the corresponding text length for each edit count and seed.

        The wavefront holds the furthest point on each diagonal. The lemma allows each edit to remove q hits. Edits
        that advance fewer than q characters remove fewer, so extension stops once the shortfall exceeds the band's
        surplus hits.
        """
        item_lengths, text_lengths = np.zeros(
            (2, self._slack + 1, len(remaining_chars)), np.int64
        )
        active = np.flatnonzero(remaining_chars > 0)
        wavefront = np.zeros((1, len(active)), np.int64)
        for edits in range(1, self._slack + 1):
            if not len(active):
                break
            padded = np.pad(wavefront, [(2, 2), (0, 0)], constant_values=-1)
            wavefront = np.maximum(
                np.maximum(padded[2:], padded[1:-1]) + 1, padded[:-2]
            )
            text_offsets = wavefront + np.arange(-edits, edits + 1)[:, None]
            positions = (item_pos[active] + direction * wavefront).ravel(), (
                text_pos[active] + direction * text_offsets
            ).ravel()
            wavefront += self._agreement(chars, *positions, direction).reshape(
                wavefront.shape
            )
            furthest = wavefront.max(axis=0)
            item_lengths[edits:, active], text_lengths[edits:, active] = (
                furthest,
                furthest + wavefront.argmax(axis=0) - edits,
            )
            can_extend = (furthest < remaining_chars[active]) & (
                self._q * edits - furthest <= surplus[active]
            )
            active = active[can_extend]
            wavefront = wavefront[:, can_extend]
        return item_lengths, text_lengths

    def _agreement(
        self,
        chars: np.ndarray,
        item_pos: np.ndarray,
        text_pos: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Return the exact match length from each position pair; ``direction`` is 1 for forwards, -1 for backwards."""
        match_lengths = (
            self._letters[item_pos] == chars.take(text_pos, mode="clip")
        ).astype(np.int64)
        active = np.flatnonzero(match_lengths)
        n_compared = 1
        while len(active):
            width = min(3 * n_compared, _CELLS_AT_ONCE // len(active) + 1)
            offsets = direction * np.arange(n_compared, n_compared + width)[:, None]
            item_chars = self._letters.take(item_pos[active] + offsets, mode="clip")
            is_match = np.logical_and.accumulate(
                item_chars == chars.take(text_pos[active] + offsets, mode="clip")
            )
            match_lengths[active] += is_match.sum(axis=0)
            active = active[is_match[-1]]
            n_compared = n_compared + width
        return match_lengths
