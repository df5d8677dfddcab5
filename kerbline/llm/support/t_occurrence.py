"""T-occurrence search: find the ids in at least T posting lists using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from kerbline.llm.support.arrays import lengths_to_offsets, row_indices

# Cost of a binary search probe relative to a heap operation. Determines how many lists are treated as long.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each term to the sorted ids of the sets that contain it. The sets must not be empty."""

    def __init__(self, term_sets: Sequence[np.ndarray]) -> None:
        self._size = len(term_sets)
        self._terms, term_ids, self._lengths = np.unique(
            np.concatenate(term_sets), return_inverse=True, return_counts=True
        )
        self._starts = lengths_to_offsets(self._lengths)
        # Store all posting lists in one sorted array so that a single call can probe many of them.
        self._postings = np.sort(
            term_ids * self._size
            + row_indices(lengths_to_offsets([len(terms) for terms in term_sets]))
        )
        self._members = memoryview(self._postings % self._size)

    def search(
        self, query: np.ndarray, min_overlap: np.ndarray, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(i, overlap)`` for each candidate set ``i`` sharing at least ``min_overlap[i]`` terms with ``query``.

        The caller may clear entries of ``candidate_mask`` between results, and the merge then skips those sets.
        """
        term_ids = np.searchsorted(self._terms, query)
        term_ids = term_ids[self._terms.take(term_ids, mode="clip") == query]
        is_candidate = np.frombuffer(candidate_mask, bool)
        is_candidate &= min_overlap <= len(term_ids)
        if not is_candidate.any():
            return
        term_ids = term_ids[np.argsort(-self._lengths[term_ids])]
        threshold = int(min_overlap[is_candidate].min())
        n_long = min(
            int(threshold / (_PROBE_COST * math.log2(self._lengths[term_ids[0]]) + 1)),
            threshold - 1,
        )
        long_list_bases = np.sort(term_ids[:n_long]) * self._size
        for set_id, count in self._merge_skip(
            term_ids[n_long:], threshold - n_long, candidate_mask
        ):
            probes = long_list_bases + set_id
            found = (
                self._postings.take(
                    np.searchsorted(self._postings, probes), mode="clip"
                )
                == probes
            )
            if (overlap := count + np.count_nonzero(found)) >= min_overlap[set_id]:
                yield set_id, overlap

    def _merge_skip(
        self, term_ids: np.ndarray, threshold: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, count)`` for each candidate found in at least ``threshold`` of the terms' posting lists."""
        set_ids = self._members
        spans = zip(
            self._starts[term_ids].tolist(), self._starts[term_ids + 1].tolist()
        )
        heap = [(set_ids[start], start, end) for start, end in spans]
        heapify(heap)
        while len(heap) >= threshold:
            min_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_id:
                popped.append(heappop(heap))
            if len(popped) >= threshold:
                if candidate_mask[min_id]:
                    yield min_id, len(popped)
                target_id = candidate_mask.find(1, min_id + 1)
            else:
                # With only threshold - 1 lists popped, no id below the next list's head can reach the threshold.
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                target_id = candidate_mask.find(1, heap[0][0])
            if target_id < 0:
                return
            while heap and heap[0][0] < target_id:
                popped.append(heappop(heap))
            for _, start, end in popped:
                if (start := bisect_left(set_ids, target_id, start, end)) < end:
                    heappush(heap, (set_ids[start], start, end))
