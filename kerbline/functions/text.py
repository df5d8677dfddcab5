"""String cleaning and matching for user input, labels and numeric strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.columns import ColumnOrName, as_column

WHITE_SPACE = " \t\r\n"

_DECIMAL = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"

# Replacements that convert a wildcard pattern to a regex, applied in order.
_PATTERN_TO_REGEX = [
    (r"[\p{Punct}&&[^%_]]", r"\\$0"),
    ("_", "."),
    ("%+", ")(?>.*?"),
    ("(?s).+", "(?s)^(?>.*?$0)"),
]


def strip(text: ColumnOrName) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize(text: ColumnOrName) -> Column:
    """Convert to uppercase, collapse whitespace to single spaces, and trim."""
    return F.trim(F.regexp_replace(F.upper(text), f"[{WHITE_SPACE}]+", " "))


def street_of(label: ColumnOrName) -> Column:
    """Return the normalized label without its leading house number."""
    return F.regexp_replace(normalize(label), "^[0-9]+ ", "")


def text_or(text: ColumnOrName, fallback: str) -> Column:
    """Return ``text``, or ``fallback`` if it is null or empty."""
    return F.when(as_column(text) != "", as_column(text)).otherwise(fallback)


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, ignoring surrounding spaces. Return null for input such as ``NaN`` or ``34,05``."""
    trimmed = F.trim(text)
    number = trimmed.try_cast("double")
    return F.when(trimmed.rlike(_DECIMAL) & (F.abs(number) < math.inf), number)


def contains_pattern(text: ColumnOrName, pattern: ColumnOrName) -> Column:
    """Check whether ``text`` contains ``pattern``, where ``%`` matches zero or more characters and ``_`` exactly one.

    Everything else is literal, including backslashes. The segments between ``%`` wildcards become atomic
    groups, so a pattern with many wildcards cannot cause catastrophic backtracking.
    """
    text = as_column(text)
    pattern = as_column(pattern)
    regex = pattern
    for old, new in _PATTERN_TO_REGEX:
        regex = F.regexp_replace(regex, old, new)
    has_wildcard = pattern.contains("%") | pattern.contains("_")
    return F.when(has_wildcard, F.rlike(text, regex)).otherwise(text.contains(pattern))


def contains_pattern_sql(text: str, pattern: str) -> str:
    """Build the SQL equivalent of :func:`contains_pattern` from two SQL expressions, for a SQL function body."""
    regex = pattern
    for old, new in _PATTERN_TO_REGEX:
        regex = f"regexp_replace({regex}, {sql_literal(old)}, {sql_literal(new)})"
    return (
        f"if({pattern} RLIKE '[%_]', {text} RLIKE {regex}, contains({text}, {pattern}))"
    )


def sql_literal(text: str) -> str:
    """Escape and quote a SQL string literal, for DDL statements that do not support bind parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
