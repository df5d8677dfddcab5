"""A static range asymmetric numeral system (rANS) coder (Duda, 2013) with interleaved states (Giesen, 2014).

Symbols are split into blocks. Within a block, ``LANES`` interleaved coder states share one stream of 32-bit
words. Each block's checkpoint stores its initial decoder state, so blocks decode independently or in parallel.
"""

from __future__ import annotations

import zlib

import numpy as np

from kerbline.llm.support.arrays import lengths_to_offsets

LANES, STEPS = 32, 512
BLOCK_SYMBOLS = LANES * STEPS

CHECKPOINT = np.dtype(
    [("first_word", "<u4"), ("crc32", "<u4"), ("states", "<u8", LANES)]
)

# Renormalization keeps each state between 2^31 and 2^63.
_STATE_LOWER_BOUND = 1 << 31


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Quantize ``counts`` to integer frequencies that sum to a power of two. Non-zero counts stay non-zero."""
    total = 1 << max(16, len(counts).bit_length() + 4)
    is_nonzero = counts > 0
    frequencies = (counts / max(counts.sum(), 1) * (total - is_nonzero.sum())).astype(
        np.int64
    ) + is_nonzero
    frequencies[np.argmax(counts)] += total - frequencies.sum()
    return frequencies


class RansCoder:
    """An rANS encoder and decoder for one :func:`scaled_frequencies` table, vectorized across blocks."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.table_crc32 = zlib.crc32(frequencies.astype("<u4"))
        self._precision = int(frequencies.sum()).bit_length() - 1
        # Pad a partial final block with an extra symbol of probability one, which leaves the state unchanged.
        self._filler = len(frequencies)
        self._frequency = np.append(frequencies, frequencies.sum()).astype(np.uint64)
        self._first_slot = np.append(lengths_to_offsets(frequencies)[:-1], 0).astype(
            np.uint64
        )
        self._symbol_in_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``symbols`` and return one checkpoint per block and the concatenated output words."""
        n_blocks = -(-len(symbols) // BLOCK_SYMBOLS)
        blocks = np.full((n_blocks, STEPS, LANES), self._filler)
        blocks.ravel()[: len(symbols)] = symbols
        states = np.full((n_blocks, LANES), _STATE_LOWER_BOUND, np.uint64)
        words = np.empty(blocks.shape, "<u4")
        emitted = np.empty(blocks.shape, bool)
        for step in reversed(range(STEPS)):
            frequency = self._frequency[blocks[:, step]]
            needs_renorm = states >= frequency << (63 - self._precision)
            words[:, step], emitted[:, step] = states, needs_renorm
            quotient, remainder = np.divmod(
                np.where(needs_renorm, states >> 32, states), frequency
            )
            states = (
                (quotient << self._precision)
                + remainder
                + self._first_slot[blocks[:, step]]
            )
        checkpoints = np.empty(n_blocks, CHECKPOINT)
        checkpoints["first_word"] = lengths_to_offsets(emitted.sum(axis=(1, 2)))[:-1]
        checkpoints["crc32"], checkpoints["states"] = _block_checksums(symbols), states
        return checkpoints, words[emitted]

    def decode(
        self, checkpoints: np.ndarray, words: np.ndarray, n_symbols: int
    ) -> np.ndarray:
        """Decode ``n_symbols`` symbols from the checkpointed blocks. Raise ``ValueError`` if a block is corrupt."""
        blocks = np.empty((len(checkpoints), STEPS, LANES), "<u4")
        words = np.append(words, np.uint32(0))
        states = checkpoints["states"].copy()
        cursors = checkpoints["first_word"].astype(np.int64)[:, None] - 1
        for step in range(STEPS):
            slots = states & ((1 << self._precision) - 1)
            blocks[:, step] = decoded = self._symbol_in_slot[
                slots.view(np.int64)
            ].astype(np.int64)
            states = (
                self._frequency[decoded] * (states >> self._precision)
                + slots
                - self._first_slot[decoded]
            )
            needs_renorm = states < _STATE_LOWER_BOUND
            cursors = cursors[:, -1:] + needs_renorm.cumsum(axis=1)
            states = np.where(
                needs_renorm, states << 32 | words.take(cursors, mode="clip"), states
            )
        symbols = blocks.ravel()[:n_symbols]
        if _block_checksums(symbols) != checkpoints["crc32"].tolist():
            raise ValueError("a block does not match its checksum")
        return symbols


def _block_checksums(symbols: np.ndarray) -> list[int]:
    symbols = symbols.astype("<u4", copy=False)
    return [
        zlib.crc32(symbols[start : start + BLOCK_SYMBOLS])
        for start in range(0, len(symbols), BLOCK_SYMBOLS)
    ]
