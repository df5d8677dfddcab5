"""Skew-safe window operations over each key's rows, ordered by time.

Non-hot keys are shuffled once and use standard window functions. Hot keys are range-partitioned into slices
at their timestamp quantiles, so even a short burst is spread across tasks. Slices are processed independently,
and one or two summary rows per slice propagate state across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbline.functions.columns import asc_nulls_last
from kerbline.operators.ranking import first_per_key
from kerbline.operators.sizes import is_known_empty
from kerbline.operators.skew import is_hot_key, get_shuffle_partitions, split_hot_keys

Aggregate = Callable[[str], Column]

_SLICE = "_slice"
_INSIDE = "_inside"

# Use several slices per task to smooth out uneven hash partitioning.
_SLICES_PER_TASK = 8


@dataclass(frozen=True)
class Timeline:
    """Rows with a non-null ``key`` and ``time``, split into non-hot (``ordinary``) and ``hot`` keys."""

    ordinary: DataFrame
    hot: DataFrame
    key: str
    time: str
    is_hot: Column
    cuts: Sequence[int]

    @classmethod
    def of(
        cls, df: DataFrame, key: str, time: str, is_hot: Column | None = None
    ) -> Timeline:
        """Split ``df`` on the ``is_hot`` predicate. By default, hot keys are detected by scanning ``df``."""
        is_hot = is_hot_key(df, [key]) if is_hot is None else is_hot
        ordinary_df, hot_df = split_hot_keys(df, [key], is_hot)
        return cls(
            ordinary_df,
            hot_df,
            key,
            time,
            is_hot,
            _compute_slice_boundaries(hot_df, time),
        )

    @classmethod
    def single(cls, df: DataFrame, time: str) -> Timeline:
        """Build one global timeline over all rows of ``df``."""
        return cls.of(df.withColumn("_all", F.col(time).isNotNull()), "_all", time)

    @property
    def rows(self) -> DataFrame:
        return self.ordinary.unionByName(self.hot)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply ``transform``, which must preserve the key and time columns and process keys independently."""
        return replace(self, ordinary=transform(self.ordinary), hot=transform(self.hot))

    def where(self, condition: Column) -> Timeline:
        return self.map(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Timeline:
        return self.map(lambda df: df.withColumns(columns))

    def first_per_instant(self, *order: str) -> Timeline:
        """Deduplicate on key and time, keeping the first row by ``order`` (nulls last). Other columns are dropped."""
        window = Window.partitionBy(self.key).orderBy(
            self.time, *asc_nulls_last(*order)
        )
        is_first = ~F.lag(self.time).over(window).eqNullSafe(F.col(self.time))
        ordinary_df = (
            self.ordinary.withColumn("_first", is_first)
            .where("_first")
            .select(self.key, self.time, *order)
        )
        return replace(
            self,
            ordinary=ordinary_df,
            hot=first_per_key(self.hot, [self.time, self.key], *order),
        )

    def with_next(self, **columns: str) -> Timeline:
        """Add lead columns from the key's next row, given as ``new_name="column"``. Times must be unique per key."""
        return self._with_neighbour(F.lead, columns)

    def with_previous(self, **columns: str) -> Timeline:
        """Add lag columns from the key's previous row. See :meth:`with_next` for usage and constraints."""
        return self._with_neighbour(F.lag, columns)

    def running_totals(self, *columns: str) -> Timeline:
        """Replace each non-null column with its cumulative sum per key, including the current timestamp."""

        def running_sums(*partition_cols: str) -> dict[str, Column]:
            return {
                name: F.sum(name).over(self._in_order(*partition_cols))
                for name in columns
            }

        hot_sums = {
            name: total + F.coalesce(F.col("_carry")[name], F.lit(0))
            for name, total in running_sums(_SLICE).items()
        }
        hot_df = (
            self._with_carry(columns, F.sum)
            .withColumns(hot_sums)
            .drop("_carry", _SLICE)
        )
        return replace(
            self, ordinary=self.ordinary.withColumns(running_sums()), hot=hot_df
        )

    def running_maxima(self, *columns: str) -> Timeline:
        """Replace each column with its cumulative maximum per key, including the current timestamp."""

        def running_maxes(*partition_cols: str) -> dict[str, Column]:
            return {
                name: F.max(name).over(self._in_order(*partition_cols))
                for name in columns
            }

        hot_maxes = {
            name: F.greatest(slice_max, F.col("_carry")[name])
            for name, slice_max in running_maxes(_SLICE).items()
        }
        hot_df = (
            self._with_carry(columns, F.max)
            .withColumns(hot_maxes)
            .drop("_carry", _SLICE)
        )
        return replace(
            self, ordinary=self.ordinary.withColumns(running_maxes()), hot=hot_df
        )

    def fill_forward(self, column: str, *tie_breakers: Column) -> Timeline:
        """Forward-fill nulls in ``column`` per key, ordered by time and ``tie_breakers``.

        For hot keys, values must increase with time, e.g. a struct whose first field is the timestamp.
        """

        def last_value(*partition_cols: str) -> Column:
            window = Window.partitionBy(self.key, *partition_cols).orderBy(
                self.time, *tie_breakers
            )
            return F.last(column, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )

        hot_value = F.coalesce(last_value(_SLICE), F.col("_carry")[column])
        hot_df = (
            self._with_carry([column], F.max)
            .withColumn(column, hot_value)
            .drop("_carry", _SLICE)
        )
        return replace(
            self, ordinary=self.ordinary.withColumn(column, last_value()), hot=hot_df
        )

    def merge_touching(self, end_col: str, **measures: Aggregate) -> DataFrame:
        """Merge adjacent intervals, treating rows as non-overlapping intervals from ``time`` to ``end_col``.

        Each measure maps a column to an aggregate that can be reapplied to its own partial
        results, such as ``F.sum`` or ``F.max``. A null in ``end_col`` marks an open-ended interval.
        """

        def merge_intervals(intervals_df: DataFrame, *partition_cols: str) -> DataFrame:
            window = self._in_order(*partition_cols)
            is_start = ~F.lag(end_col).over(window).eqNullSafe(F.col(self.time))
            start_time = F.max(F.when(is_start, F.col(self.time))).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
            agg_exprs = [
                agg_func(name).alias(name) for name, agg_func in measures.items()
            ]
            return (
                intervals_df.withColumn("_opened_at", start_time)
                .groupBy("_opened_at", self.key, *partition_cols)
                .agg(F.max_by(end_col, self.time).alias(end_col), *agg_exprs)
                .withColumnRenamed("_opened_at", self.time)
            )

        partial_df = self._with_edges_lined_up(
            merge_intervals(self._in_slices(), _SLICE)
        )
        return merge_intervals(self.ordinary).unionByName(
            merge_intervals(partial_df, _INSIDE).drop(_INSIDE)
        )

    def _with_neighbour(
        self, offset_func: Callable[[Column], Column], columns: dict[str, str]
    ) -> Timeline:
        values = F.struct(
            *[F.col(source).alias(name) for name, source in columns.items()]
        )
        sliced_df = self._in_slices().withColumn(
            "_other", offset_func(values).over(self._in_order(_SLICE))
        )
        hot_df = (
            self._with_edges_lined_up(sliced_df)
            .withColumn(
                "_other",
                F.coalesce("_other", offset_func(values).over(self._in_order(_INSIDE))),
            )
            .withColumns({name: F.col("_other")[name] for name in columns})
            .drop("_other", _SLICE, _INSIDE)
        )
        offset_exprs = {
            name: offset_func(F.col(source)).over(self._in_order())
            for name, source in columns.items()
        }
        return replace(
            self, ordinary=self.ordinary.withColumns(offset_exprs), hot=hot_df
        )

    def _with_carry(self, columns: Sequence[str], agg_func: Aggregate) -> DataFrame:
        """Return the sliced hot rows with ``_carry``, a struct of aggregates over the key's preceding slices."""
        slice_keys = [self.key, _SLICE]
        preceding_window = (
            Window.partitionBy(self.key)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_aggs_df = (
            self._sliced()
            .groupBy(*slice_keys)
            .agg(*[agg_func(name).alias(name) for name in columns])
        )
        carry = F.struct(
            *[agg_func(name).over(preceding_window).alias(name) for name in columns]
        )
        return self._in_slices().join(
            slice_aggs_df.select(*slice_keys, carry.alias("_carry")), slice_keys, "left"
        )

    def _with_edges_lined_up(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition by key and ``_inside``: the slice ID for interior rows, null for a slice's first and last row."""
        window = self._in_order(_SLICE)
        is_interior = (
            F.lag(self.time).over(window).isNotNull()
            & F.lead(self.time).over(window).isNotNull()
        )
        return self._spread(
            sliced_df.withColumn(_INSIDE, F.when(is_interior, F.col(_SLICE))), _INSIDE
        )

    def _sliced(self) -> DataFrame:
        """Assign each hot row a slice ID: the number of boundaries at or before its time, found by binary search."""
        boundaries = F.from_json(F.lit(str(list(self.cuts))), "ARRAY<BIGINT>")
        time_micros = F.unix_micros(self.time)

        def advance_index(index: Column, step: Column) -> Column:
            return F.when(
                F.get(boundaries, index + step - 1) <= time_micros, index + step
            ).otherwise(index)

        steps = F.lit([1 << bit for bit in range(len(self.cuts).bit_length(), -1, -1)])
        return self.hot.withColumn(_SLICE, F.aggregate(steps, F.lit(0), advance_index))

    def _in_slices(self) -> DataFrame:
        return self._spread(self._sliced(), _SLICE)

    def _spread(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Repartition with an explicit count, since one key's rows compress so well that AQE would coalesce them."""
        return df.repartition(get_shuffle_partitions(df), self.key, partition_col)

    def _in_order(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(self.key, *partition_cols).orderBy(self.time)


def _compute_slice_boundaries(df: DataFrame, time: str) -> list[int]:
    """Return epoch-microsecond boundaries for roughly equal slices. They affect partitioning only, never results."""
    if is_known_empty(df):
        return []
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(df)
    quantiles_sql = ", ".join(f"{i / num_slices}D" for i in range(1, num_slices))
    boundaries = df.agg(
        F.percentile_approx(
            F.unix_micros(time), F.expr(f"array({quantiles_sql})"), 4 * num_slices
        )
    ).first()[0]
    return sorted(set(boundaries or []))


def as_of_join(
    probes_df: DataFrame,
    events_df: DataFrame,
    key: str,
    probe_time: str,
    event_time: str,
    order: Sequence[str],
    is_hot: Column,
) -> DataFrame:
    """Left-join each probe row to its key's latest event at or before it, adding the event time and ``order`` columns.

    Timestamp ties resolve to the smallest event by ``order``. Both sides are unioned into one timeline,
    so the join needs a single sort and each probe row matches at most one event. ``is_hot`` identifies keys
    that are skewed on either side. Keys and timestamps must not be null.
    """
    probe_struct = F.struct(*[name for name in probes_df.columns if name != key])
    packed_probes_df = probes_df.select(
        key, F.col(probe_time).alias("_at"), probe_struct.alias("_probe")
    )

    def union_sides(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        packed_events_df = right_df.select(
            key,
            F.col(event_time).alias("_at"),
            F.struct(event_time, *order).alias("_event"),
        )
        return left_df.unionByName(packed_events_df, allowMissingColumns=True)

    ordinary_df = union_sides(
        packed_probes_df.where(~is_hot), events_df.where(~is_hot)
    ).repartition(key)
    hot_df = union_sides(
        packed_probes_df.where(is_hot),
        first_per_key(events_df.where(is_hot), [event_time, key], *order),
    )
    tie_breakers = [
        F.col("_event").isNull(),
        *[F.col("_event")[name].desc_nulls_first() for name in order],
    ]
    boundaries = _compute_slice_boundaries(
        union_sides(packed_probes_df.where(is_hot), events_df.where(is_hot)), "_at"
    )
    filled_df = (
        Timeline(ordinary_df, hot_df, key, "_at", is_hot, boundaries)
        .fill_forward("_event", *tie_breakers)
        .rows
    )
    return filled_df.where(F.col("_probe").isNotNull()).select(
        key, "_probe.*", "_event.*"
    )
