"""Strict JSON parsing and serialization."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.columns import ColumnOrName, as_column, let_bind
from kerbline.functions.text import strip

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON numbers that the parser would reformat: those with a fraction or an exponent, and negative zero.
_INEXACT_NUMBER = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0"
_REFORMATTED_NUMBER = r'^(?:-?\d+\.\d|0$|"-?Infinity)'


def parse_document(text: ColumnOrName, schema: str) -> Column:
    """Parse text as exactly one JSON value matching ``schema``; return null for anything else.

    ``from_json`` alone stops after the first value and ignores trailing content. To detect this, the text
    is wrapped in a document that ends with a sentinel key, the text's own hash. The parser only reaches
    that key by consuming all of the text.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"parts":{"values":['), text, F.lit('],"'), sentinel, F.lit('":[]}}')
    )
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "corrupt"}

    def extract_single_value(parsed: Column) -> Column:
        values = parsed["parts"]["values"]
        is_valid = parsed["corrupt"].isNull() & (
            F.map_keys(parsed["parts"]) == F.array(F.lit("values"), sentinel)
        )
        return F.when(is_valid & (F.size(values) == 1), values[0])

    parsed = F.from_json(
        wrapped, f"parts MAP<STRING, ARRAY<{schema}>>, corrupt STRING", options
    )
    return let_bind(parsed, extract_single_value)


def parse_object_array(text: ColumnOrName, element_schema: str) -> Column:
    """Parse one complete JSON array of objects matching ``element_schema``; return null for anything else."""
    parsed = F.array(parse_document(text, f"ARRAY<{element_schema}>"))
    return F.get(
        F.filter(
            parsed, lambda objects: F.forall(objects, lambda item: item.isNotNull())
        ),
        0,
    )


def quote_numbers(text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Quote numeric literals in ``fields``, so that ``2.50`` is read as written and not as 2.5.

    JSON allows a string wherever it allows a number, so quoting does not change whether the text is valid.
    """
    return F.regexp_replace(
        text,
        rf'("(?:{"|".join(fields)})"\s*:\s*)({_INEXACT_NUMBER})(?=\s*[,}}])',
        '$1"$2"',
    )


def with_exact_numbers(
    text: ColumnOrName, fields: Sequence[str], parse: Callable[[Column], Column]
) -> Column:
    """Parse an array of objects with ``parse``, preserving the original formatting of numbers in ``fields``.

    Quoting is more expensive than parsing, so the text is quoted and reparsed only if a value looks reformatted.
    """

    def looks_reformatted(item: Column) -> Column:
        return reduce(or_, [item[field].rlike(_REFORMATTED_NUMBER) for field in fields])

    reparsed = let_bind(quote_numbers(text, fields), parse)
    return let_bind(
        parse(as_column(text)),
        lambda items: F.when(F.exists(items, looks_reformatted), reparsed).otherwise(
            items
        ),
    )


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_prefix = F.left(F.schema_of_variant(value), F.lit(4))
    return (
        F.when(type_prefix == "STRI", "string")
        .when(type_prefix == "OBJE", "object")
        .when(type_prefix == "ARRA", "array")
        .when(type_prefix == "BOOL", "boolean")
        .when(type_prefix != "VOID", "number")
        .otherwise("null")
    )


def strip_code_fence(text: ColumnOrName) -> Column:
    """Strip surrounding whitespace, one opening code fence (bare or ``json``) and one closing fence."""
    without_opening_fence = F.regexp_replace(strip(text), r"^```(?:json)?", "")
    return strip(F.regexp_replace(without_opening_fence, r"```\z", ""))


def to_document(value: ColumnOrName) -> Column:
    """Serialize to single-line JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
