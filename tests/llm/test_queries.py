"""Test the corpus queries on sample data and the pipeline on synthetic documents with injected defects."""

from __future__ import annotations

import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kerbline.llm import queries
from kerbline.llm.__main__ import main
from kerbline.llm.specs import corpus_spec_sql
from kerbline.llm.support.storing import materialize
from tests.comparison import assert_same_table, collect_rows
from tests.llm.corpora import (
    BYTES,
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_DOCUMENT,
    WORDS,
    ids_of,
    get_executed_plan,
    generate_text,
    mutate_words,
    table,
)

ITEM = generate_text(500, 40)
PASSAGE = generate_text(501, 90)
SHORT_PASSAGE = " ".join(word[:4] for word in generate_text(502, 51).split())


@pytest.fixture
def texts(spark, small_sample) -> list[tuple[int, str]]:
    return collect_rows(
        queries.read_table(spark, small_sample, "documents"), "doc_id", "text"
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    rows = [(seed, generate_text(seed, 300)) for seed in range(200)]
    rows += [
        (200, rows[0][1]),
        (201, mutate_words(rows[1][1], 1, 2)),
        (202, "too short"),
        (203, None),
    ]
    rows += [(204, f"{generate_text(204, 200)} {ITEM.title()} {generate_text(205, 9)}")]
    rows += [
        (205 + n, f"{generate_text(300 + n, 200)} {n}{PASSAGE}{n} end")
        for n in range(2)
    ]
    rows += [
        (207 + n, f"{generate_text(310 + n, 500)} {n} {SHORT_PASSAGE} {n} end")
        for n in range(2)
    ]
    rows += [
        (seed, generate_text(seed, 300).replace(" ", "$$$ "))
        for seed in range(210, 230)
    ]
    data_dir = tmp_path_factory.mktemp("planted")
    table(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.range(150).selectExpr(
        "id as doc_id", "1 as quality", "0 as toxic"
    ).write.parquet(f"{data_dir}/labels.parquet")
    table(spark, [(0, ITEM)]).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["near_duplicate_components", "repeated_spans", "warc_index"]
)
def test_query_matches_sql_spec(spark, small_sample, name):
    with duckdb.connect() as connection:
        for view in ("documents", "pages"):
            connection.read_parquet(f"{small_sample}/{view}.parquet").create_view(view)
        expected = connection.sql(corpus_spec_sql(name)).to_arrow_table()
    actual = getattr(queries, name)(spark, small_sample).toArrow()
    assert_same_table(actual, expected)


def test_repeated_passage_under_400_bytes_is_counted_but_not_removed(spark, tmp_path):
    rows = [
        (1, f"a {SHORT_PASSAGE} b"),
        (2, f"c {SHORT_PASSAGE} d {PASSAGE}"),
        (3, PASSAGE),
        (4, ITEM),
        (5, None),
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = materialize(queries.repeated_spans(spark, str(tmp_path)))
    passage_bytes = len(PASSAGE.encode())
    expected = [
        (1, 0, 51, 1),
        (2, passage_bytes, 141, 2),
        (3, passage_bytes, 90, 1),
        (4, 0, 0, 0),
        (5, 0, 0, 0),
    ]
    assert (
        collect_rows(result_df, "doc_id", "n_removed", "n_passage_words", "n_passages")
        == expected
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        assert_same_table(
            result_df.toArrow(),
            connection.sql(corpus_spec_sql("repeated_spans")).to_arrow_table(),
        )


def test_token_queries_match_reference_tokenizers(spark, small_sample, texts):
    def checksum(token_ids: list[int]) -> int:
        return zlib.crc32(np.array(token_ids, "<u4"))

    stream = [[*ids_of(BYTES, text), 2] for _, text in texts]
    index_entries = zip(texts, [0, *accumulate(map(len, stream))], stream)
    expected = [
        (doc_id, start, len(token_ids), checksum(token_ids))
        for (doc_id, _), start, token_ids in index_entries
    ]
    assert collect_rows(queries.token_file_index(spark, small_sample)) == expected

    tokens_by_doc = {doc_id: [*ids_of(WORDS, text), 1] for doc_id, text in texts}
    expected_counts = [
        (doc_id, len(token_ids) - 1) for doc_id, token_ids in tokens_by_doc.items()
    ]
    assert (
        collect_rows(queries.token_counts(spark, small_sample), "doc_id", "n_tokens")
        == expected_counts
    )
    segments = queries.packed_pieces(spark, small_sample).collect()
    assert all(
        segment.ids_crc32
        == checksum(tokens_by_doc[segment.doc_id][segment.start :][: segment.length])
        for segment in segments
    )
    assert sum(segment.length for segment in segments) == sum(
        map(len, tokens_by_doc.values())
    )


def test_shards_cover_all_documents_without_python_udfs(spark, small_sample, texts):
    sharded_df = queries.hilbert_shards(spark, small_sample)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert collect_rows(sharded_df, "doc_id", "size", "text_crc32") == expected
    assert set(collect_rows(sharded_df.groupBy("shard").count(), "count")) == {
        (12,),
        (13,),
    }
    assert not any(
        keyword in get_executed_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_language_model_beats_baseline_on_held_out_documents(spark, sample):
    held_out_df = queries.language_model_scores(spark, sample).where("held_out")
    base_score, model_score = held_out_df.groupBy().sum("base_score", "score").first()
    assert 0.95 * base_score < model_score < 0


def test_queries_run_from_cli(spark, planted, tmp_path):
    def query_doc_ids(query: str, condition: str) -> list[int]:
        main([query, "--data", planted, "--output", str(tmp_path / query)])
        return [
            doc_id
            for (doc_id,) in collect_rows(
                spark.read.parquet(str(tmp_path / query)).where(condition), "doc_id"
            )
        ]

    assert query_doc_ids("document_quality", "not kept") == [202, 203, *range(210, 230)]
    assert query_doc_ids("benchmark_leaks", "contaminated") == [204]


def test_pipeline_removes_only_injected_defects(spark, planted):
    tokens_by_doc = {}
    for doc_id, _, token_ids in collect_rows(
        corpus_pipeline.run(spark, planted), "doc_id", "start", "ids"
    ):
        tokens_by_doc[doc_id] = (
            tokens_by_doc.get(doc_id, []) + np.frombuffer(token_ids, "<u4").tolist()
        )
    expected_texts = {seed: generate_text(seed, 300) for seed in range(200)}
    expected_texts |= {
        205 + n: f"{generate_text(300 + n, 200)} {n}{n} end" for n in (0, 1)
    }
    expected_texts |= {
        207 + n: f"{generate_text(310 + n, 500)} {n}  {n} end" for n in (0, 1)
    }
    assert tokens_by_doc == {
        doc_id: [*ids_of(WORDS, text), 1] for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize("place, n_kept", [(0, 8), (1, 18), (2, 15), (3, 19)])
def test_stage_preserves_input_columns_on_edge_cases(spark, planted, place, n_kept):
    conflicting_columns = [
        "kept",
        "score",
        "id",
        "spans",
        "n_removed",
        "row",
        "leaks",
        "contaminated",
        "column2",
        "a.b",
    ]
    docs = table(
        spark, [*EDGE_CASE_DOCUMENTS, VERY_LONG_DOCUMENT], conflicting_columns
    ).withColumn("n_chars", F.lit(None).cast("long"))
    result_df = materialize(
        corpus_pipeline.PIPELINE_STAGES[place][1](spark, docs, planted)
    )
    assert result_df.dtypes == docs.dtypes
    assert len(collect_rows(result_df)) == n_kept and set(
        collect_rows(result_df)
    ) <= set(collect_rows(docs))


def test_packing_handles_edge_cases_and_all_stages_accept_empty_input(spark, planted):
    segments = corpus_pipeline.pack_sequences(
        spark, table(spark, EDGE_CASE_DOCUMENTS, ["ids", "offset"]), planted
    )
    assert segments.where("start = 0").count() == len(EDGE_CASE_DOCUMENTS)
    docs = table(spark, [])
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, planted))
    assert docs.isEmpty()
