"""Split texts into overlapping fragments so that identical windows always fall into fragments with the same anchor.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash (Roberts et al., 2004).
Consecutive windows usually share an anchor, and those that do are merged into one fragment.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from kerbline.llm.support.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    concat_ranges,
    run_offsets,
)
from kerbline.llm.support.texts import uint64_windows, find_runs

# Hashes are built from overlapping 8-byte shingles.
MIN_ANCHOR_BYTES = 8

# Long texts are processed in sections of this many windows.
_SECTION_SIZE = 1 << 19


class Fragments(NamedTuple):
    """Each fragment's source ``text`` index, its ``start`` and ``size`` in that text, and its anchor and content hashes.

    Periodic text yields runs of identical fragments. Each run is stored once, with its number of ``copies``
    and its ``stretch``, the distance from the start of the first copy to the start of the last.
    """

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    stretch: np.ndarray
    copies: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


class Fragmenter:
    """Splits texts so that each window of ``window`` bytes belongs to exactly one fragment.

    Texts, windows and fragments are all aligned to symbols of ``unit`` bytes, which must be a power of two.
    """

    def __init__(self, window: int, anchor_bytes: int, unit: int = 1) -> None:
        self._window = window
        self._anchor_bytes = anchor_bytes
        self._unit = unit
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
        self._powers, self._inverses = (
            np.cumprod(np.full(_SECTION_SIZE + window, base))
            for base in (GOLDEN_RATIO_64, inverse)
        )

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Fragments]:
        for section_start in range(0, len(data) - self._window + 1, _SECTION_SIZE):
            section = data[
                section_start : section_start + _SECTION_SIZE + self._window - 1
            ]
            starts, sizes, anchor_hashes, content_hashes = self._cut_section(
                section, np.clip(offsets - section_start, 0, len(section))
            )
            text_idx = (
                np.searchsorted(offsets, section_start + starts, side="right") - 1
            )
            run_bounds = run_offsets(text_idx, content_hashes)
            run_starts = run_bounds[:-1]
            starts = section_start + starts - offsets[text_idx]
            extent = (
                starts[run_starts],
                sizes[run_starts],
                starts[run_bounds[1:] - 1] - starts[run_starts],
                np.diff(run_bounds),
            )
            yield Fragments(
                text_idx[run_starts],
                *extent,
                anchor_hashes[run_starts].view(np.int64),
                content_hashes[run_starts].view(np.int64),
            )

    def _cut_section(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        n_shingles = len(data) - 7
        shingles_per_anchor = self._anchor_bytes - 7
        prefix_sums = np.zeros(n_shingles + 1, np.uint64)
        np.cumsum(
            mix64(uint64_windows(data)[:n_shingles] + GOLDEN_RATIO_64)
            * self._powers[:n_shingles],
            out=prefix_sums[1:],
        )
        anchor_hashes = (
            prefix_sums[shingles_per_anchor:] - prefix_sums[:-shingles_per_anchor]
        ) * self._inverses[: len(prefix_sums) - shingles_per_anchor]

        # Pack the position into the low 32 bits so that a window's minimum hash also gives its location.
        min_hashes = anchor_hashes >> 32 << 32 | np.arange(
            1, len(anchor_hashes) + 1, dtype=np.uint64
        )
        n_covered = 1
        n_candidates = self._window - self._anchor_bytes + 1
        while step := min(n_covered, n_candidates - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        anchor_positions = np.zeros(len(data), np.uint32)
        anchor_positions[: len(min_hashes)] = min_hashes
        n_partial_windows = np.minimum(np.diff(offsets), self._window - 1)
        anchor_positions[
            concat_ranges(offsets[1:] - n_partial_windows, n_partial_windows)
        ] = 0

        starts, ends, _ = find_runs(
            anchor_positions[:: self._unit], -(-offsets // self._unit)
        )
        starts, sizes = (
            starts * self._unit,
            (ends - starts - 1) * self._unit + self._window,
        )
        content_hashes = (
            prefix_sums[starts + sizes - 7] - prefix_sums[starts]
        ) * self._inverses[starts]
        return (
            starts,
            sizes,
            anchor_hashes[anchor_positions[starts] - 1],
            content_hashes,
        )
