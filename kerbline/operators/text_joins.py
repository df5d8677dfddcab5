"""Pattern-matching and fuzzy (edit distance) joins, both implemented as equi-joins."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import pushdown_barrier
from kerbline.functions.text import contains_pattern
from kerbline.operators.ranking import first_per_key
from kerbline.operators.skew import join_dimension, repartition_evenly, salted_join
from kerbline.sources.scratch import materialize

# N-gram lengths used to index texts. Length 0 handles patterns that contain no literals.
_NGRAM_LENGTHS = [0, 1, 2, 4, 8, 16]

# Number of text segments guaranteed to be unchanged by any allowed set of edits.
_INTACT_SEGMENTS = 4


def pattern_join(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each distinct ``pattern`` to the distinct rows of ``texts`` whose ``text`` passes :func:`contains_pattern`.

    A match must contain every literal n-gram of the pattern, so each pattern is only evaluated against
    the texts that contain its rarest n-gram.
    """
    text_ngrams = _with_ngrams(
        repartition_evenly(texts).withColumn(
            "_length", F.explode(F.lit(_NGRAM_LENGTHS))
        ),
        "text",
    )

    literals = F.split("pattern", "[%_]")
    max_length = F.array_max(F.transform(literals, lambda literal: F.length(literal)))
    ngram_length = F.array_max(
        F.filter(F.lit(_NGRAM_LENGTHS), lambda length: length <= max_length)
    )
    pattern_ngrams = _with_ngrams(
        patterns.withColumn("_length", ngram_length).withColumn(
            "_piece", F.explode(literals)
        ),
        "_piece",
    )

    ngram_counts = materialize(text_ngrams.groupBy("_gram").count())
    with_counts = join_dimension(
        pattern_ngrams.select("pattern", "_gram"), ngram_counts, ["_gram"]
    ).fillna({"count": 0})
    rarest_ngrams = materialize(
        first_per_key(with_counts, ["pattern"], "count", "_gram").where(
            F.col("count") > 0
        )
    )
    postings = join_dimension(
        text_ngrams.drop("_length"),
        rarest_ngrams.select("_gram").distinct(),
        ["_gram"],
        "left_semi",
    )
    candidates = salted_join(
        rarest_ngrams.select("pattern", "_gram"), postings, ["_gram"]
    )
    return candidates.where(contains_pattern("text", "pattern")).select(
        "pattern", *texts.columns
    )


def _with_ngrams(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each row into its distinct n-grams of ``_length`` characters, hashed into ``_gram``."""
    length = F.col("_length")
    starts = F.sequence(
        F.lit(1), F.when(length == 0, 1).otherwise(F.length(text_col) - length + 1)
    )
    ngrams = F.transform(
        starts, lambda start: F.xxhash64(F.substring(text_col, start, length))
    )
    return df.where(F.length(text_col) >= length).withColumn(
        "_gram", F.explode(F.array_distinct(ngrams))
    )


def edit_distance_join(
    query_df: DataFrame, reference_df: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Join distinct ``typed`` texts to distinct ``known`` texts within ``max_edits``, with the distance as ``edits``.

    Each reference text is split into equal segments, of which at most ``max_edits`` can be edited. It is
    indexed once per combination of edited segments, by a hash of the remaining ones. Each query text probes
    every combination with every possible length change of the edited segments. The number of join keys per
    text is independent of its length, and each key covers most of the text, so false positives are rare.
    """
    num_segments = _INTACT_SEGMENTS + max_edits
    edit_combinations = list(combinations(range(num_segments), max_edits))
    delta_range = range(-max_edits, max_edits + 1)
    length_deltas = [
        deltas
        for deltas in product(delta_range, repeat=max_edits)
        if sum(map(abs, deltas)) <= max_edits
    ]

    index = _with_signatures(
        reference_df,
        "known",
        num_segments,
        [(edited, (0,) * max_edits) for edited in edit_combinations],
    )
    probes = _with_signatures(
        query_df, "typed", num_segments, list(product(edit_combinations, length_deltas))
    )
    return (
        salted_join(probes, index, ["_signature"])
        .select(
            "typed",
            "known",
            pushdown_barrier(F.levenshtein("typed", "known", max_edits)).alias("edits"),
        )
        .where(F.col("edits") >= 0)
        .distinct()
    )


def _with_signatures(
    df: DataFrame,
    text_col: str,
    num_segments: int,
    layouts: list[tuple[tuple[int, ...], tuple[int, ...]]],
) -> DataFrame:
    """Generate one signature row per text and layout. A layout lists the edited segments and their length deltas."""

    def layout_to_sql(edited: tuple[int, ...], deltas: tuple[int, ...]) -> str:
        intact = tuple(
            segment for segment in range(num_segments) if segment not in edited
        )
        shifts = tuple(
            sum(delta for index, delta in zip(edited, deltas) if index < segment)
            for segment in intact
        )
        return f"named_struct('_growth', {sum(deltas)}, '_intact', array{intact}, '_shift', array{shifts})"

    def extract_segment(index: int) -> Column:
        segment = F.col("_intact")[index]
        start, end = (
            F.floor(boundary * F.col("_length") / num_segments).cast("int")
            for boundary in (segment, segment + 1)
        )
        return F.substring(text_col, start + F.col("_shift")[index] + 1, end - start)

    signature = F.xxhash64(
        "_length",
        "_intact",
        *[extract_segment(index) for index in range(_INTACT_SEGMENTS)],
    )
    return (
        repartition_evenly(df)
        .select(
            text_col,
            F.inline(
                F.expr(
                    f"array({', '.join(layout_to_sql(*layout) for layout in layouts)})"
                )
            ),
        )
        .withColumn("_length", F.length(text_col) - F.col("_growth"))
        .where(F.col("_length") >= 0)
        .select(text_col, signature.alias("_signature"))
    )
