"""Extraction of known address and street mentions from free-text questions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import ColumnOrName
from kerbline.functions.text import street_of
from kerbline.operators.ranking import first_per_key
from kerbline.operators.skew import join_dimension, repartition_evenly
from kerbline.operators.text_joins import edit_distance_join
from kerbline.sources.scratch import materialize

SEARCH_NEAR = "search_near"
SEARCH_STREET = "search_street"

# Directional prefixes and street type suffixes that users often omit.
_DIRECTION = r"^[NESW] "
_STREET_TYPE = r" (?:ST|AVE|BLVD|DR|PL|WAY)$"

# Fuzzy matching allows one edit per this many characters of an n-gram, up to two edits.
_CHARACTERS_PER_EDIT = 8


def build_gazetteer(places: DataFrame, inventory: DataFrame) -> DataFrame:
    """Build a lookup table from each place or street ``name`` variant to its search ``tool`` and ``location``."""
    street = street_of("blockface")
    streets = inventory.select(
        F.explode(F.array(street, F.regexp_replace(street, _DIRECTION, ""))).alias(
            "location"
        )
    )
    targets = places.select(
        F.col("place").alias("location"), F.lit(SEARCH_NEAR).alias("tool")
    ).unionByName(streets.withColumn("tool", F.lit(SEARCH_STREET)))
    full_name = F.array_join(_tokenize("location"), " ")
    variants = F.posexplode(
        F.array(full_name, F.regexp_replace(full_name, _STREET_TYPE, ""))
    )
    entries = targets.select("*", variants.alias("shortened", "name")).where(
        F.col("name") != ""
    )
    return materialize(
        first_per_key(entries, ["name"], "shortened", "tool", "location").drop(
            "shortened"
        )
    )


def with_mentions(questions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add the ``tool`` and ``location`` of the longest gazetteer match in each distinct ``question``, or nulls.

    Word n-grams are matched exactly first. If that finds no address, n-grams that start with a house number
    or end with a street type are also fuzzy matched, with an edit distance of at most two.
    """
    is_matched = F.col("tool").isNotNull()
    is_address_like = F.col("name").rlike(rf"^\d+ |{_STREET_TYPE}")
    # Use a hash as the join key to avoid copying the full question text for each of its words.
    keyed = questions.withColumn("_key", F.sha2("question", 256))
    ngrams = _candidate_ngrams(keyed, _tokenize("question"), gazetteer).select(
        "_key", "name"
    )
    ngrams = materialize(
        join_dimension(ngrams, gazetteer, ["name"]).where(is_matched | is_address_like)
    )
    exact_matches = ngrams.where(is_matched).withColumn("edits", F.lit(0))
    unmatched = ngrams.where(~is_matched).select("_key", F.col("name").alias("typed"))
    candidates = materialize(
        unmatched.join(
            exact_matches.where(F.col("tool") == SEARCH_NEAR), "_key", "left_anti"
        )
    )

    pairs = edit_distance_join(
        candidates.select("typed").distinct(), gazetteer.select("name").toDF("known")
    )
    valid_pairs = pairs.where(
        F.col("edits") * _CHARACTERS_PER_EDIT <= F.length("typed")
    )
    fuzzy_matches = join_dimension(
        candidates,
        valid_pairs.withColumnRenamed("known", "name").join(gazetteer, "name"),
        ["typed"],
        "inner",
    )
    mentions = exact_matches.unionByName(fuzzy_matches.drop("typed"))
    best_matches = first_per_key(
        mentions, ["_key"], 2 * F.col("edits") - F.length("name"), "tool", "location"
    )
    return keyed.join(best_matches, "_key", "left").drop("_key")


def with_named_place(
    questions: DataFrame, places: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Add the ``place`` and ``place_kind`` whose full name matches tokens in each ``question`` exactly, or nulls.

    Matches are ranked by most tokens, then earliest position, then address before street, then ``place`` ascending.
    """

    def tokenize_alphanumeric(column: str) -> Column:
        return F.transform(
            F.regexp_extract_all(column, F.lit(r"[\p{L}\p{N}]+"), 0),
            lambda token: F.upper(token),
        )

    streets = inventory.select(street_of("blockface"), F.lit("street"))
    locations = places.select("place", F.lit("address").alias("place_kind")).union(
        streets
    )
    entries = locations.withColumn(
        "name", F.array_join(tokenize_alphanumeric("place"), " ")
    ).where(F.col("name") != "")
    gazetteer = materialize(first_per_key(entries, ["name"], "place_kind", "place"))
    keyed = questions.withColumn("_key", F.sha2("question", 256))
    ngrams = _candidate_ngrams(
        keyed.select("_key", "question").distinct(),
        tokenize_alphanumeric("question"),
        gazetteer,
    )
    matches = join_dimension(ngrams, gazetteer, ["name"], "inner")
    best_matches = first_per_key(
        matches, ["_key"], -F.col("length"), F.col("start"), "place", "place_kind"
    )
    return join_dimension(keyed, best_matches, ["_key"]).drop("_key")


def _tokenize(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(F.upper(text), F.lit(r"[\p{L}\p{N}']+"), 0)


def _candidate_ngrams(
    questions: DataFrame, tokens: Column, gazetteer: DataFrame
) -> DataFrame:
    """Explode questions into n-grams (``name``, ``start``, ``length``) for each word count in the gazetteer."""
    word_counts = gazetteer.agg(F.collect_set(F.size(F.split("name", " ")))).first()[0]
    words, length = F.col("words"), F.col("length")
    return (
        repartition_evenly(questions)
        .withColumn("words", tokens)
        .withColumn("length", F.explode(F.lit(word_counts).cast("array<int>")))
        .where(length <= F.size(words))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.size(words) - length + 1))
        )
        .select(
            "_key",
            "start",
            "length",
            F.array_join(F.slice(words, "start", length), " ").alias("name"),
        )
    )
