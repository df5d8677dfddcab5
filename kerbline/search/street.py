"""Case-insensitive substring search on street labels. ``%`` matches any sequence of characters, ``_`` exactly one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.defaults import (
    DEFAULT_LIMIT,
    DEFAULT_STATUS,
    DEFAULT_STREET_LIST_LIMIT,
    UNKNOWN_LOCATION,
)
from kerbline.functions.columns import asc_nulls_last
from kerbline.functions.json_text import to_document
from kerbline.functions.text import contains_pattern, text_or
from kerbline.operators.ranking import rank_top_n_per_group, rank_top_n
from kerbline.operators.skew import join_dimension
from kerbline.operators.text_joins import pattern_join
from kerbline.search.spots import get_max_limit, rank_spots, with_default_arguments
from kerbline.sources.scratch import materialize

SPOT_FIELDS = ["spaceid", "address", "lat", "lng", "status"]

_SEARCH_KEYS = ["pattern", "status"]


def is_on_street(street: str) -> Column:
    """Return whether ``blockface`` matches ``street``. An empty street matches all rows, including null labels."""
    return (
        contains_pattern(F.upper("blockface"), F.upper(F.lit(street)))
        if street
        else F.lit(True)
    )


def search_street(
    enriched_df: DataFrame,
    street: str = "",
    status: str = DEFAULT_STATUS,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the first matches, ordered by space and time. On the full history, all may belong to one space."""
    matches_df = enriched_df.where(
        (F.col("occupancystate") == status) & is_on_street(street)
    )
    ranked_df = rank_top_n(
        matches_df, asc_nulls_last("spaceid", "event_timestamp"), limit
    )
    return (
        _with_spot_fields(ranked_df)
        .withColumnRenamed("occupancystate", "status")
        .select("rank", *SPOT_FIELDS)
    )


def list_streets(
    enriched_df: DataFrame, limit: int = DEFAULT_STREET_LIST_LIMIT
) -> DataFrame:
    """Return the first ``limit`` distinct street labels in code point order."""
    labels_df = (
        enriched_df.select("blockface").where(F.col("blockface").isNotNull()).distinct()
    )
    return rank_top_n(labels_df, asc_nulls_last("blockface"), limit).select(
        "rank", "blockface"
    )


def answer_street_requests(requests_df: DataFrame, spots_df: DataFrame) -> DataFrame:
    """Batch :func:`search_street` over a table of ``search_id``, ``street_name``, ``status`` and ``max_results``."""
    prepared_df = _prepare_requests(requests_df)
    results_df = join_dimension(
        prepared_df,
        _rank_matching_spots(prepared_df, spots_df),
        [*_SEARCH_KEYS, "max_results"],
        "inner",
    )
    return results_df.select("search_id", "rank", *SPOT_FIELDS)


def build_street_results_json(requests_df: DataFrame, spots_df: DataFrame) -> DataFrame:
    """Return each request's results as a JSON array of spots in rank order, or ``[]`` if nothing matches."""
    prepared_df = _prepare_requests(requests_df)
    sorted_spots = F.array_sort(
        F.collect_list(F.struct("rank", F.struct(*SPOT_FIELDS).alias("spot")))
    )["spot"]
    documents_df = (
        _rank_matching_spots(prepared_df, spots_df)
        .groupBy(*_SEARCH_KEYS, "max_results")
        .agg(
            F.count("*").cast("int").alias("spot_count"),
            to_document(sorted_spots).alias("document"),
        )
    )
    results_df = join_dimension(
        prepared_df, documents_df, [*_SEARCH_KEYS, "max_results"]
    ).fillna({"spot_count": 0, "document": "[]"})
    return results_df.select("search_id", "spot_count", "document")


def find_unmatched_terms(requests_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Return the search terms that match no label, and so no spot of any status, with their request counts."""
    terms_df = materialize(
        _prepare_requests(requests_df)
        .where(F.col("pattern") != "")
        .groupBy("pattern")
        .count()
    )
    labels_df = materialize(
        inventory_df.select(F.upper("blockface").alias("text")).dropna().distinct()
    )
    matched_df = (
        pattern_join(terms_df.select("pattern"), labels_df).select("pattern").distinct()
    )
    return terms_df.join(matched_df, "pattern", "left_anti").toDF("term", "requests")


def select_candidate_labels(
    searches_df: DataFrame, labelled_df: DataFrame, max_limit: int
) -> DataFrame:
    """Return the labels that may contain the top ``max_limit`` spots for each requested ``pattern`` and ``status``.

    These are the ``max_limit`` labels with the lowest minimum ``spaceid``. The rest are pruned map-side,
    so a pattern that matches the whole city does not shuffle or materialize all of its labels.
    """
    min_space_ids_df = labelled_df.groupBy("text", "status").agg(
        F.min("spaceid").alias("spaceid")
    )
    first_spots_df = materialize(
        join_dimension(
            min_space_ids_df,
            searches_df.select("status").distinct(),
            ["status"],
            "left_semi",
        )
    )
    matches_df = pattern_join(searches_df.select("pattern").distinct(), first_spots_df)
    return rank_top_n_per_group(
        matches_df, _SEARCH_KEYS, asc_nulls_last("spaceid"), max_limit
    ).select(*_SEARCH_KEYS, "text")


def _prepare_requests(requests_df: DataFrame) -> DataFrame:
    pattern = F.upper(F.coalesce("street_name", F.lit(""))).alias("pattern")
    return with_default_arguments(requests_df).select(
        "search_id", pattern, "status", "max_results"
    )


def _rank_matching_spots(prepared_df: DataFrame, spots_df: DataFrame) -> DataFrame:
    """Rank the spots for each distinct search. Patterns are matched against distinct labels, not spaces or events."""
    distinct_requests_df = materialize(
        prepared_df.where(F.col("max_results") > 0)
        .select(*_SEARCH_KEYS, "max_results")
        .distinct()
    )
    searches_df = distinct_requests_df.groupBy(*_SEARCH_KEYS).agg(
        F.max("max_results").alias("max_results")
    )
    max_limit = get_max_limit(distinct_requests_df)
    order_by = asc_nulls_last("spaceid")

    labelled_df = spots_df.where(F.col("blockface").isNotNull()).withColumn(
        "text", F.upper("blockface")
    )
    matches_df = materialize(
        select_candidate_labels(
            searches_df.where(F.col("pattern") != ""), labelled_df, max_limit
        )
    )
    top_spots_df = rank_top_n_per_group(
        labelled_df, ["text", "status"], order_by, max_limit
    )
    on_street_df = join_dimension(
        join_dimension(matches_df, searches_df, _SEARCH_KEYS, "inner"),
        top_spots_df,
        ["text", "status"],
        "inner",
    )
    any_street_df = searches_df.where(F.col("pattern") == "").join(
        rank_top_n_per_group(spots_df, ["status"], order_by, max_limit), "status"
    )

    ranked_df = rank_spots(
        on_street_df.drop("text").unionByName(any_street_df),
        _SEARCH_KEYS,
        order_by,
        max_limit,
    ).drop("max_results")
    return _with_spot_fields(
        ranked_df.join(distinct_requests_df, _SEARCH_KEYS).where(
            F.col("rank") <= F.col("max_results")
        )
    )


def _with_spot_fields(df: DataFrame) -> DataFrame:
    with_address_df = df.withColumn(
        "address", text_or("blockface", UNKNOWN_LOCATION)
    ).drop("blockface")
    return with_address_df.withColumnsRenamed({"latitude": "lat", "longitude": "lng"})
