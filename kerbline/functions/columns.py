"""Small helpers for building and ordering columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def clamp(column: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    return F.greatest(F.lit(low), F.least(as_column(column), F.lit(high)))


def asc_nulls_last(*columns: ColumnOrName) -> list[Column]:
    """Return ascending sort expressions with nulls last, the convention for all tie-breaks in this library."""
    return [as_column(column).asc_nulls_last() for column in columns]


def min_struct(*columns: ColumnOrName) -> Column:
    """Aggregate to the lexicographically smallest tuple of ``columns``, with nulls last.

    The result is a struct in which columns passed by name keep that name. It allows partial
    aggregation before the shuffle, and all of its fields come from the same row.
    """
    fields = []
    for index, column in enumerate(columns):
        name = column if isinstance(column, str) else f"_value{index}"
        fields += [
            as_column(column).isNull().alias(f"_missing{index}"),
            as_column(column).alias(name),
        ]
    return F.min(F.struct(*fields))


def let_bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def pushdown_barrier(column: Column) -> Column:
    """Prevent predicate pushdown from inlining an expensive expression into downstream filters.

    Filters are pushed through projections but not through generators. Use at most one per ``select``.
    """
    return F.explode(F.array(column))
