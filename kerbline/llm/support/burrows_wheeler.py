"""Repeated substring detection on a Burrows-Wheeler transform (BWT), using breadth-first backward extension.

Beller, Gog, Ohlebusch and Schnattinger (2013) compute the longest common prefix (LCP) of adjacent suffixes in
increasing order of length. Stopping at a threshold leaves exactly the pairs whose LCP is at least that long.
"""

from __future__ import annotations

import numpy as np

from kerbline.llm.support.arrays import factorize, is_run_start, concat_ranges

# Two ranks and a position are packed into one 63-bit sort key.
MAX_SYMBOLS = (1 << 21) - 1


def repeat_starts(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions where a repeated substring of ``length`` symbols starts, across all texts."""
    alphabet, codes = factorize(data)
    n_codes, n_texts = len(alphabet), len(offsets) - 1
    # End each text with a unique sentinel so that matches cannot cross text boundaries.
    symbols = np.insert(
        codes.astype(np.min_scalar_type(n_codes + n_texts)),
        offsets[1:],
        n_codes + np.arange(n_texts),
    )
    suffixes = suffix_array(symbols)
    matches_previous = bounded_lcp_array(symbols[suffixes - 1], length) == length
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffixes] = matches_previous[:-1] | matches_previous[1:]
    return is_repeated[symbols < n_codes]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(f"a transform takes at most {MAX_SYMBOLS} symbols")
    size = len(symbols)
    index_bits = len(symbols).bit_length()
    symbol_bits = int(symbols.max()).bit_length()
    prefix_length = (63 - index_bits) // symbol_bits
    padded, (keys, order, ranks) = np.pad(symbols, (0, prefix_length)), np.zeros(
        (3, size), np.int64
    )
    for shift in range(prefix_length):
        keys = keys << symbol_bits | padded[shift : shift + size]
    positions = suffixes = np.arange(size)
    while len(positions):
        packed = np.sort(keys << index_bits | suffixes)
        order[positions] = suffixes = packed & ((1 << index_bits) - 1)
        is_group_start = is_run_start(packed >> index_bits)
        ranks[suffixes] = group_ranks = np.maximum.accumulate(
            positions * is_group_start
        )
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = group_ranks[tied] << index_bits | ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order


def bounded_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP array capped at ``limit``. Entry i compares the suffixes ranked i - 1 and i; both ends are -1.

    Level d holds intervals of suffixes that share a prefix of d symbols. Each is extended backwards by every
    symbol in its range of the BWT. If the LCP entry at an extension's right boundary is still unset, it is set
    to d, and only those extensions are carried to the next level.
    """
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    is_group_start = is_run_start(bwt[by_symbol])
    # For each position: the LF mapping (rank of the suffix one symbol longer) and its symbol's previous and next occurrence.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[by_symbol] = np.arange(size)
    prev_occurrence[by_symbol] = np.where(is_group_start, -1, np.roll(by_symbol, 1))
    next_occurrence[by_symbol] = np.where(
        np.roll(is_group_start, -1), size, np.roll(by_symbol, -1)
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = -1
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    depth = 0
    while len(starts) and depth < limit:
        widths = ends - starts
        positions = concat_ranges(starts, widths)
        first_occurrences = positions[
            prev_occurrence[positions] < np.repeat(starts, widths)
        ]
        last_occurrences = positions[
            next_occurrence[positions] >= np.repeat(ends, widths)
        ]
        # The extended intervals are disjoint, so sorting starts and ends separately pairs them up.
        starts = np.sort(lf_mapping[first_occurrences])
        ends = np.sort(lf_mapping[last_occurrences]) + 1
        is_new = lcp.take(ends) == limit
        starts, ends = starts[is_new], ends[is_new]
        lcp[ends], depth = depth, depth + 1
    return lcp
