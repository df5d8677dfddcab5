"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous stage and a directory containing the ``labels`` and ``benchmark``
tables. Every stage except the last preserves its input columns, regardless of their names, and leaves nulls
unchanged. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.decontamination import find_leaks
from kerbline.llm.near_duplicates import drop_near_duplicates, duplicate_components
from kerbline.llm.packing import split_into_segments, token_stream
from kerbline.llm.quality import fit_log_ratios, evaluate_quality
from kerbline.llm.queries import (
    PASSAGE_WORDS,
    WORD_END_ID,
    WORD_TOKENIZER,
    read_documents,
    read_table,
    read_trusted_documents,
)
from kerbline.llm.repeated_spans import remove_repeats
from kerbline.llm.support.pretokens import tokenizer_file
from kerbline.llm.support.storing import materialize_with_cleanup


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    log_ratios = fit_log_ratios(docs, read_trusted_documents(spark, sf_dir))
    return _restore_column_names(
        evaluate_quality(_alias_passthrough_columns(docs), log_ratios).where("kept"),
        docs,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per group. Texts with no words are all kept."""
    return drop_near_duplicates(docs, duplicate_components(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage from the texts and update ``n_chars``.

    A passage is at least 400 bytes or 50 words long. Documents with no text remaining, such as long duplicate
    rows, are dropped. Documents with nothing to remove, including null and empty texts, are unchanged.
    """
    is_unchanged = F.col("n_removed") == 0
    deduplicated = remove_repeats(
        _alias_passthrough_columns(docs), min_words=PASSAGE_WORDS
    )
    retained = deduplicated.where(
        is_unchanged | (F.col("n_removed") < F.octet_length("text"))
    )
    retained = retained.withColumn(
        "text", F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
    )
    if "n_chars" in docs.columns:
        retained = retained.withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
    return _restore_column_names(retained, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    flagged = find_leaks(
        _alias_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(flagged.where(~F.col("contaminated")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, one row per segment. A null or empty text yields one end token."""
    segments = split_into_segments(
        token_stream(docs, tokenizer_file(WORD_TOKENIZER), WORD_END_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns by position so that columns added by an operator cannot overwrite them."""
    stage_columns = ("doc_id", "text", "n_chars")
    return docs.toDF(
        *(
            name if name in stage_columns else f"column{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_column_names(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(_alias_passthrough_columns(docs).columns).toDF(*docs.columns)
