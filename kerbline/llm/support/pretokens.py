"""Cached tokenization. Texts are split at boundaries no token can span, and each worker encodes a pre-token once."""

from __future__ import annotations

import json
import os
import unicodedata
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kerbline.llm.support.arrays import lengths_to_offsets, concat_ranges
from kerbline.llm.support.texts import is_white_space, span_hashes, text_bytes

MISSING = -1

# A worker's cache is cleared at either limit, at which point it uses 64 MB for the table and 64 MB for the ids.
_CACHED_PRETOKENS, _CACHED_IDS = 1 << 21, 1 << 24

# UTF-8 encodings, as integers, of the non-ASCII characters that a regex may treat as whitespace.
_MULTIBYTE_SPACES = np.array(
    [
        int.from_bytes(character.encode())
        for character in map(chr, range(0x80, 0x3001))
        if character.isspace() or unicodedata.category(character) == "Cf"
    ]
)

# Tokenizer steps that never depend on context across the boundaries from ``pretoken_bounds``.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORDS},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_SPLITTERS = [
    [_BYTE_LEVEL | {"use_regex": True}],
    [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
]


def tokenizer_file(name: str) -> str:
    """Return the path of a tokenizer file under the ``TOKENIZER_DIR`` environment variable's directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pretoken_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return pre-token offsets, splitting texts where whitespace begins and between a letter and a comma or period."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_letter = ((prev_bytes | 0x20) >= ord("a")) & ((prev_bytes | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_white_space(next_bytes) & (prev_bytes > 0x20)) | (
        is_letter & ((next_bytes == ord(",")) | (next_bytes == ord(".")))
    )
    multibyte_ends = np.flatnonzero(is_boundary[1:-1] & (prev_bytes >= 0x80))
    trailing_bytes = sum(
        data[multibyte_ends - i].astype(np.int64) << 8 * i for i in range(3)
    )
    is_boundary[
        multibyte_ends[
            np.isin(trailing_bytes, _MULTIBYTE_SPACES)
            | np.isin(trailing_bytes & 0xFFFF, _MULTIBYTE_SPACES)
        ]
        + 1
    ] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Vocabulary:
    """A ``tokenizers`` JSON definition, loaded on the driver so that executors do not need the file."""

    def __init__(self, path: str) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        self._may_cut = _encodes_pretokens_independently(json.loads(self.definition))

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts and return their bytes, the pre-token byte offsets, and each text's offset into the pre-tokens.

        If splitting is not known to be safe for this tokenizer, each text is treated as a single pre-token.
        """
        data, offsets = text_bytes(texts)
        bounds = pretoken_bounds(data, offsets) if self._may_cut else np.unique(offsets)
        return data, bounds, np.searchsorted(bounds, offsets)


def _encodes_pretokens_independently(config: dict) -> bool:
    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    def is_split_safe(token: dict) -> bool:
        is_single_pretoken = (
            len(pretoken_bounds(*text_bytes(pa.array([token["content"]])))) == 2
        )
        return is_single_pretoken and not any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )

    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and get_steps(config["pre_tokenizer"], "pretokenizers") in _LOCAL_SPLITTERS
        and all(map(is_split_safe, config["added_tokens"]))
    )


def pretoken_keys(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a non-zero hash per pre-token, since zero marks an empty :class:`HashTable` slot."""
    return span_hashes(data, bounds[:-1], bounds[1:]) | np.uint64(1)


class HashTable:
    """An open-addressing hash table for up to ``capacity`` keys, with vectorized probing over two flat arrays."""

    def __init__(self, capacity: int, dtype: type) -> None:
        self._bits = max(2 * capacity - 1, 1).bit_length()
        self._keys = np.zeros(1 << self._bits, np.uint64)
        self._values = np.full(1 << self._bits, MISSING, dtype)

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._slots(keys)]

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the empty slot where linear probing stops if the key is absent."""
        slots = (keys >> (64 - self._bits)).view(np.int64)
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != 0))
        while len(pending):
            slots[pending] = (slots[pending] + 1) & (len(self._keys) - 1)
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != 0)]
        return slots


class CachingEncoder:
    """A per-worker tokenizer with a bounded cache of token ids keyed by pre-token."""

    def __init__(
        self, vocabulary: Vocabulary, capacity: int = _CACHED_PRETOKENS
    ) -> None:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.vocabulary = vocabulary
        self._capacity = capacity
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. No special tokens are added."""
        data, bounds, text_offsets = self.vocabulary.cut(texts)
        cache_offsets, lengths = self.look_up(
            data, bounds[:-1], bounds[1:], pretoken_keys(data, bounds)
        )
        return (
            self._ids[concat_ranges(cache_offsets, lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def look_up(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's offset into the cached ids and its token count, encoding cache misses first."""
        if self._n_entries >= self._capacity or self._n_ids >= _CACHED_IDS:
            self._forget()
        entries = self._entries.get(keys)
        misses = np.flatnonzero(entries == MISSING)
        new_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        raw = data.tobytes()
        spans = zip(
            starts[misses[first_indices]].tolist(), ends[misses[first_indices]].tolist()
        )
        new_entries = self._remember([raw[start:end].decode() for start, end in spans])
        entries[misses] = new_entries[inverse]
        remaining_capacity = self._capacity - self._n_entries
        self._entries.put(
            new_keys[:remaining_capacity], new_entries[:remaining_capacity]
        )
        self._n_entries += len(new_keys)
        return entries >> 32, entries & 0xFFFFFFFF

    def _remember(self, pretokens: list[str]) -> np.ndarray:
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                pretokens, add_special_tokens=False
            )
        ]
        cache_offsets = self._n_ids + lengths_to_offsets([len(ids) for ids in encoded])
        if cache_offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, cache_offsets[-1])
        self._ids[cache_offsets[0] : cache_offsets[-1]] = list(
            chain.from_iterable(encoded)
        )
        self._n_ids = cache_offsets[-1]
        return cache_offsets[:-1] << 32 | np.diff(cache_offsets)

    def _forget(self) -> None:
        self._entries, self._ids = HashTable(self._capacity, np.int64), np.empty(
            _CACHED_IDS, "<u4"
        )
        self._n_entries = self._n_ids = 0
