"""Queries that run the corpus operators with production parameters on a folder of Parquet tables.

The folder must contain the tables that a query reads, as ``<name>.parquet``: ``documents`` (doc_id, text, lang,
source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.decontamination import find_leaks
from kerbline.llm.language_model import score_documents
from kerbline.llm.near_duplicates import duplicate_components
from kerbline.llm.packing import split_into_segments, token_stream
from kerbline.llm.quality import fit_log_ratios, evaluate_quality
from kerbline.llm.repeated_spans import remove_repeats
from kerbline.llm.sharding import assign_shards
from kerbline.llm.support.pretokens import tokenizer_file
from kerbline.llm.support.storing import materialize
from kerbline.llm.token_counts import count_tokens
from kerbline.llm.token_files import read_token_files, write_token_files
from kerbline.llm.warc_reader import read_warc, resolve_revisits
from kerbline.llm.warc_writer import write_warc
from kerbline.operators.sizes import largest_input_bytes
from kerbline.sources.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
SHARDS = 16

# A repeat of this many words is reported as a passage even if it is below the byte threshold (Lee et al., 2022).
PASSAGE_WORDS = 50

_WORTH_DEALING_BYTES = 4 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus. A single file from 4 MiB up to one row group is repartitioned, as it would use only one core."""
    docs = read_table(spark, folder, "documents")
    if (
        _WORTH_DEALING_BYTES <= largest_input_bytes(docs) <= _ROW_GROUP_BYTES
        and len(docs.inputFiles()) == 1
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def read_trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the label rows of documents that are marked as high quality and not marked as toxic."""
    return read_table(spark, folder, "labels").where(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, its score against the trusted documents, and whether it is kept."""
    docs = read_documents(spark, folder)
    scored = evaluate_quality(
        docs, fit_log_ratios(docs, read_trusted_documents(spark, folder))
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "score")


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards with equal row counts, clustered by language, source and size."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    size_and_checksum = [
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    ]
    metadata = materialize(
        read_table(spark, folder, "documents").select(
            "doc_id", "lang", "source", *size_and_checksum
        )
    )
    sharded = assign_shards(
        metadata, ["lang", "source", "size"], SHARDS, tiebreak=["text_crc32", "doc_id"]
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document segment in sequences of 2,048 tokens, with a checksum of its ids."""
    stream = token_stream(
        read_table(spark, folder, "documents"),
        tokenizer_file(WORD_TOKENIZER),
        WORD_END_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return split_into_segments(stream).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    counts = count_tokens(read_documents(spark, folder), tokenizer_file(WORD_TOKENIZER))
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains a benchmark passage, and where."""
    checked = find_leaks(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return checked.select(
        "doc_id", "contaminated", F.size("leaks").cast("long").alias("n_leaks"), "leaks"
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to entropy-coded token files, read them back, and return an index row per document."""
    stream = token_stream(
        read_table(spark, folder, "documents"),
        tokenizer_file(BYTE_TOKENIZER),
        BYTE_END_ID,
    )
    write_token_files(stream, path := create_scratch_folder(spark))
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 80% of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_documents(spark, folder), held_out)


def warc_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return an index row per page."""
    write_warc(
        read_table(spark, folder, "pages"),
        path := create_scratch_folder(spark),
        datetime.now(UTC),
    )
    records = resolve_revisits(materialize(read_warc(spark, path).drop("payload")))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component, using a Jaccard threshold of 0.8 on five-word shingles."""
    return duplicate_components(read_documents(spark, folder))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document is covered by repeated 400-byte substrings, and a digest of the remainder.

    A 50-word passage is often shorter than 400 bytes and is then not removed, so the result also counts the
    words covered by repeated 50-grams and the passages they form.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    n_words = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(docs, report_words=PASSAGE_WORDS).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        n_words.alias("n_passage_words"),
        F.size("passages").cast("long").alias("n_passages"),
    )
