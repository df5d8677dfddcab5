"""Test token counts, sequence packing and token files against full-text encoding by the tokenizers library."""

from __future__ import annotations

import json
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from kerbline.llm.packing import assemble_sequences, split_into_segments, token_stream
from kerbline.llm.support.pretokens import (
    MISSING,
    CachingEncoder,
    Vocabulary,
    pretoken_keys,
    tokenizer_file,
)
from kerbline.llm.support.rans import BLOCK_SYMBOLS, RansCoder, scaled_frequencies
from kerbline.llm.support.texts import text_bytes
from kerbline.llm.token_counts import count_tokens, build_token_count_lookup
from kerbline.llm.token_files import read_token_files, write_token_files
from tests.comparison import sort_rows, collect_rows
from tests.llm.corpora import (
    BYTES,
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_DOCUMENT,
    WORDS,
    ids_of,
    get_executed_plan,
    generate_text,
    table,
)
from tests.sessions import changed_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
TEXT_FRAGMENTS = [
    *"aZ1.,'s \n\t\r\x1c\x00é\u0301\u00a0\u2003\u3000\u0085\u180e\u2028Σİ漢😀",
    "<|endoftext|>",
    "'ll",
    "  ",
]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_caching_encoder_matches_reference_on_cache_overflow(name):
    encoder = CachingEncoder(Vocabulary(tokenizer_file(name)), capacity=64)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            max_size=8,
        )
    )
    def assert_matches_reference(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == [ids_of(name, text) for text in texts]

    assert_matches_reference()


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(tokenizer_file(BYTES)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    token_ids, _ = CachingEncoder(Vocabulary(str(path))).encode(
        pa.array(["one, two.\nthree"])
    )
    assert (
        token_ids.tolist()
        == Tokenizer.from_file(str(path)).encode("one, two.\nthree").ids
    )


def test_token_counts_match_reference_without_shuffle(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        VERY_LONG_DOCUMENT,
        (1, "a " * 2048),
        (2, "a " * 2049),
    ]
    counts_df = count_tokens(
        table(spark, rows, ["n_tokens", "n_bytes", "pretokens"]), tokenizer_file(WORDS)
    )
    sizes = [
        (doc_id, len((text or "").encode()), len(ids_of(WORDS, text)))
        for doc_id, text in rows
    ]
    expected = sort_rows((*size, size[2] > 2048, "pretokens") for size in sizes)
    assert (
        collect_rows(
            counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit", "pretokens"
        )
        == expected
    )
    assert "Exchange" not in get_executed_plan(counts_df)


def test_lookup_table_contains_most_frequent_pretokens(spark):
    docs = table(
        spark,
        [
            (seed, f"x{seed} the kalomiren the kalomiren rare{seed}")
            for seed in range(9)
        ],
    )
    lookup = build_token_count_lookup(docs, tokenizer_file(WORDS), table_size=2)
    keys = pretoken_keys(*text_bytes(pa.array([" the", " kalomiren", " rare1"])))
    assert lookup.get(keys).tolist() == [1, len(ids_of(WORDS, "kalomiren")), MISSING]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs = spark.sql("select 1 as doc_id, cast(x'6120ff' as string) as text")
    assert collect_rows(count_tokens(docs, tokenizer_file(WORDS)), "n_tokens") == [
        (len(ids_of(WORDS, "a �")),)
    ]


def test_segments_cover_documents_and_sequences_without_gaps_or_overlaps(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        VERY_LONG_DOCUMENT,
        *((seed, generate_text(seed, seed)) for seed in range(60)),
    ]
    with changed_settings(spark, NO_COALESCE_CONF):
        stream = token_stream(
            table(spark, rows, ["start", "part", "ids", "tiebreak"]),
            tokenizer_file(WORDS),
            1,
        )
    documents, position = [], 0
    for segment in (
        split_into_segments(stream, 256).orderBy("sequence_id", "offset").collect()
    ):
        assert (segment.sequence_id, segment.offset) == divmod(
            position, 256
        ) and 0 < segment.length <= 256 - segment.offset
        if segment.start == 0:
            documents.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (
            documents[-1][0],
            len(documents[-1][2]),
        )
        documents[-1][2].extend(np.frombuffer(segment.ids, "<u4").tolist())
        position += segment.length
    expected = [
        (doc_id, len(ids_of(WORDS, text)) + 1, [*ids_of(WORDS, text), 1])
        for doc_id, text in rows
    ]
    assert sort_rows(documents) == sort_rows(expected)
    assert [row[0] for row in documents] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert collect_rows(stream) == collect_rows(
        token_stream(table(spark, rows[::-1], parts=1), tokenizer_file(WORDS), 1)
    )


@pytest.mark.parametrize("last_words, n_padding", [(2, 5), (3, 0), (7, 0)])
def test_short_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, last_words, n_padding
):
    docs = table(spark, [(1, "a a"), (2, "a a a a"), (3, "a " * last_words)])
    segments = split_into_segments(token_stream(docs, tokenizer_file(WORDS), 1), 8)
    full_sequence, last_sequence = (
        assemble_sequences(segments, 8, pad_id=9).orderBy("sequence_id").collect()
    )
    assert [tuple(segment) for segment in full_sequence.boundaries] == [
        (0, 3, 1, 0),
        (3, 5, 2, 0),
    ] and full_sequence.n_padding == 0
    assert np.frombuffer(last_sequence.ids, "<u4").tolist() == [
        *ids_of(WORDS, "a " * last_words),
        1,
        *[9] * n_padding,
    ]


@pytest.mark.parametrize("count", [1, 31, BLOCK_SYMBOLS, 3 * BLOCK_SYMBOLS + 33])
@pytest.mark.parametrize("alphabet", [1, 2, 70_000])
def test_rans_coder_round_trip(count, alphabet):
    symbols = (np.random.default_rng(count).zipf(1.3, count) % alphabet).astype("<u4")
    coder = RansCoder(scaled_frequencies(np.bincount(symbols)))
    assert np.array_equal(coder.decode(*coder.encode(symbols), count), symbols)


def test_rans_blocks_decode_independently_and_compress_close_to_entropy():
    symbols = (np.random.default_rng(0).zipf(1.2, 8 * BLOCK_SYMBOLS) % 5000).astype(
        "<u4"
    )
    counts = np.bincount(symbols)
    checkpoints, words = (coder := RansCoder(scaled_frequencies(counts))).encode(
        symbols
    )
    assert 32 * len(words) < -1.01 * np.log2(counts[symbols] / len(symbols)).sum()
    words[: checkpoints["first_word"][5]] = 0
    assert np.array_equal(
        coder.decode(checkpoints[5:6], words, BLOCK_SYMBOLS), np.split(symbols, 8)[5]
    )
    with pytest.raises(ValueError, match="checksum"):
        coder.decode(checkpoints[4:5], words, BLOCK_SYMBOLS)


def test_token_files_round_trip(spark, tmp_path):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        VERY_LONG_DOCUMENT,
        *((seed, generate_text(seed, 300)) for seed in range(40)),
    ]
    with changed_settings(spark, NO_COALESCE_CONF):
        stream = token_stream(
            table(spark, rows, ["file", "record", "n_tokens"]), tokenizer_file(BYTES), 2
        )
    write_token_files(stream, str(tmp_path), file_bytes=4000, frame_tokens=1500)
    actual = collect_rows(
        read_token_files(spark, str(tmp_path)), "start", "n_tokens", "doc_id", "ids"
    )
    expected = [
        (doc_id, np.array([*ids_of(BYTES, text), 2], "<u4").tobytes())
        for doc_id, text in rows
    ]
    assert sort_rows(row[2:] for row in actual) == sort_rows(expected)
    assert [row[0] for row in actual] == [0, *accumulate(row[1] for row in actual[:-1])]
    assert [row[2] for row in actual[2:]] == sorted(
        row[0] for row in rows if row[0] is not None
    )
    assert len(list(tmp_path.glob("tokens-*.rans"))) > 4
    with pytest.raises(FileExistsError):
        write_token_files(stream, str(tmp_path))


@pytest.mark.parametrize("place", [6, 30, -200])
def test_read_fails_on_corrupt_or_missing_token_file(spark, tmp_path, place):
    write_token_files(
        token_stream(
            table(spark, [(1, generate_text(1, 900))]), tokenizer_file(BYTES), 2
        ),
        str(tmp_path / "sound"),
    )
    (corrupt_dir := tmp_path / "damaged").mkdir()
    (corrupt_dir / "manifest.json").write_bytes(
        (tmp_path / "sound/manifest.json").read_bytes()
    )
    with pytest.raises(ValueError, match="does not hold"):
        read_token_files(spark, str(corrupt_dir))
    # Flip one bit to simulate corruption.
    (token_file,) = (tmp_path / "sound").glob("tokens-*")
    (content := bytearray(token_file.read_bytes()))[place] ^= 4
    (corrupt_dir / token_file.name).write_bytes(content)
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(corrupt_dir)).collect()


def test_counting_packing_and_token_files_handle_empty_input(spark, tmp_path):
    empty_df = table(spark, [])
    stream = token_stream(empty_df, tokenizer_file(BYTES), 2)
    write_token_files(stream, str(tmp_path))
    assert count_tokens(empty_df, tokenizer_file(WORDS)).collect() == []
    assert assemble_sequences(split_into_segments(stream)).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
