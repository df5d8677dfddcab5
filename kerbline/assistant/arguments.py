"""Extraction of optional search arguments (status, result limit and radius) from free-text questions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.defaults import DEFAULT_LIMIT
from kerbline.functions.text import WHITE_SPACE
from kerbline.schemas import OCCUPIED
from kerbline.search.spots import with_default_arguments

ARGUMENTS = ["status", "max_results", "radius_meters"]

_NUMBER_WORDS = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty"
).split()

# Metres per unit of length, keyed by a regex matching the unit's common spellings.
_METERS_PER_UNIT = {
    "m|meters?|metres?": 1.0,
    "km|kilometers?|kilometres?": 1_000.0,
    "ft|foot|feet": 0.3048,
    "mi|miles?": 1_609.344,
}

_MAX_INT64 = 2**63 - 1

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_GAP = f"[{WHITE_SPACE}]+"
_DIGITS = r"\d{1,3}(?:,\d{3})++|\d+"
# The lookbehinds prevent matching the "5" in "2.5" or the "one" in "twenty-one".
_NUMBER = rf"{_START}(?<!\d\.)(?<!ty-)({_DIGITS}|{'|'.join(_NUMBER_WORDS)})"
_OCCUPIED = r"(?<!not )\b(?:occupied|taken)\b"
_QUALIFIER = "available|closest|empty|free|nearest|occupied|open|parking|taken|vacant"


def extract_limit() -> Column:
    """Extract the first count of spots, spaces, streets or blocks from ``question``, e.g. "1,200 spots"."""
    return _extract_integer(f"{_NUMBER}{_GAP}(?:spots?|spaces?|streets|blocks){_END}")


def extract_radius() -> Column:
    """Extract the first distance in metres that follows "within" in ``question``."""
    return _extract_integer(
        f"{_START}within{_GAP}{_NUMBER}{_GAP}(?:m|meters|metres){_END}"
    )


def with_arguments(
    questions: DataFrame, default_limit: Column | int = DEFAULT_LIMIT
) -> DataFrame:
    """Add the ``ARGUMENTS`` columns parsed from ``question``, using defaults for any that are not specified.

    Numbers may be arbitrarily large. Also supports qualified counts such as "3 free spots" and units other than metres.
    """
    qualified_limit = _extract_integer(
        f"{_NUMBER}{_GAP}(?:(?:{_QUALIFIER}){_GAP})*+(?:spot|space|option|street|block)s?{_END}"
    )
    radius_pattern = rf"{_START}within{_GAP}((?:{_DIGITS})(?:\.\d+)?|{'|'.join(_NUMBER_WORDS)})\s*(?:%s){_END}"
    radius_meters = F.round(
        F.coalesce(
            *[
                _extract_number(radius_pattern % unit, "double") * factor
                for unit, factor in _METERS_PER_UNIT.items()
            ]
        )
    )
    argument_values = [
        F.when(F.lower("question").rlike(_OCCUPIED), OCCUPIED),
        F.coalesce(extract_limit(), qualified_limit, F.lit(default_limit)),
        F.coalesce(
            extract_radius(),
            radius_meters.try_cast("long"),
            F.when(radius_meters.isNotNull(), _MAX_INT64),
        ),
    ]
    return with_default_arguments(
        questions.withColumns(dict(zip(ARGUMENTS, argument_values)))
    )


def _extract_number(pattern: str, data_type: str) -> Column:
    token = F.regexp_extract(F.lower("question"), pattern, 1)
    word_value = F.nullif(
        F.find_in_set(token, F.lit(",".join(_NUMBER_WORDS))), F.lit(0)
    )
    return F.coalesce(F.translate(token, ",", "").try_cast(data_type), word_value)


def _extract_integer(pattern: str) -> Column:
    """Extract the integer matching ``pattern`` from ``question``, clamped to the int64 maximum on overflow."""
    return F.when(
        F.lower("question").rlike(pattern),
        F.coalesce(_extract_number(pattern, "long"), F.lit(_MAX_INT64)),
    )
