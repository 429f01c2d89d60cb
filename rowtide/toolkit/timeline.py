"""Skew-resistant ordered window aggregates.

A plain window sends all rows of a key to the same task. A `Timeline` first samples the data for
hot keys and range-partitions them into slices by sort order. Each slice is aggregated separately,
and a one-row summary per slice carries results across slice boundaries. The boundaries affect only
load balancing, never the result; without hot keys the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.toolkit.keyed import join_on
from rowtide.toolkit.skew import HotKeys


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate that can be computed slice by slice."""

    value: Column
    within_slice: Callable[[str, WindowSpec], Column]
    summarize_slice: Callable[[str, Column], Column]
    across_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> WindowAggregate:
    """Return the last non-null `value` before the current row."""

    def last_non_null(name: str, window: WindowSpec) -> Column:
        return F.last(name, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return WindowAggregate(
        value, last_non_null, _non_null_aggregator(F.max_by), last_non_null, F.coalesce
    )


def following(value: Column) -> WindowAggregate:
    """Return the first non-null `value` after the current row."""

    def next_non_null(name: str, window: WindowSpec) -> Column:
        return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)

    return WindowAggregate(
        value, next_non_null, _non_null_aggregator(F.min_by), next_non_null, F.coalesce
    )


def running_sum(value: Column) -> WindowAggregate:
    """Sum `value` up to and including the current row, treating null as zero."""
    return _cumulative(
        F.zeroifnull(value),
        F.sum,
        lambda slice_sum, carry: slice_sum + F.zeroifnull(carry),
    )


def running_count(counted: Column | None = None) -> WindowAggregate:
    """Count rows up to and including the current row, optionally only where `counted` is true."""
    return running_sum(F.lit(1) if counted is None else counted.cast("int"))


def running_max(value: Column) -> WindowAggregate:
    """Return the maximum `value` up to and including the current row."""
    return _cumulative(value, F.max, F.greatest)


def earlier_max(value: Column) -> WindowAggregate:
    """Return the maximum `value` before the current row."""
    return _cumulative(value, F.max, F.greatest, through=-1)


def earlier_min(value: Column) -> WindowAggregate:
    """Return the minimum `value` before the current row."""
    return _cumulative(value, F.min, F.least, through=-1)


def _non_null_aggregator(agg_fn: Callable) -> Callable[[str, Column], Column]:
    return lambda name, sort_key: agg_fn(
        name, F.when(F.col(name).isNotNull(), sort_key)
    )


def _cumulative(
    value: Column, agg_fn: Callable, combine: Callable, through: int = 0
) -> WindowAggregate:
    def aggregate_up_to(end: int) -> Callable[[str, WindowSpec], Column]:
        return lambda name, w: agg_fn(name).over(
            w.rowsBetween(Window.unboundedPreceding, end)
        )

    return WindowAggregate(
        value,
        aggregate_up_to(through),
        lambda name, _: agg_fn(name),
        aggregate_up_to(-1),
        combine,
    )


class Timeline:
    """A window partitioned by key and ordered by integer columns, nulls first.

    Without keys, the window spans the whole table.
    """

    def __init__(self, hot_keys: HotKeys):
        self._hot = hot_keys
        self._keys = hot_keys.keys
        self._order = hot_keys.order
        self._slice = f"_slice_{uuid4().hex[:8]}"

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], *order: str) -> Timeline:
        """Build a timeline for data with the key distribution of `rows`. Scans `rows` twice."""
        return cls(HotKeys.of(rows, keys, order))

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows before `scan`, sharing its shuffle if there are no hot keys."""
        return (
            rows if self._hot or not self._keys else rows.repartition(*self._keys)
        ).distinct()

    def scan(self, rows: DataFrame, **aggs: WindowAggregate) -> DataFrame:
        """Add one column per window aggregate.

        The result may include a helper column that lets subsequent scans reuse the shuffle, so
        select the output columns after the last scan.
        """
        rows = rows.withColumns({name: agg.value for name, agg in aggs.items()})
        if not self._hot:
            return self._windowed(rows, self._keys, aggs)

        partition_cols = [*self._keys, self._slice]
        shuffled_df = rows
        if self._slice not in rows.columns:
            rows = rows.withColumn(self._slice, self._hot.slice_number())
            shuffled_df = rows.repartition(*partition_cols)
        windowed_df = self._windowed(shuffled_df, partition_cols, aggs)
        # Safe to broadcast: one row per hot key slice, and `HotKeys` caps the number of slices.
        carry_df = F.broadcast(self._carries(rows.where(self._hot.is_hot()), aggs))
        combined_cols = {
            name: agg.combine(F.col(name), F.col(f"_carry_{name}"))
            for name, agg in aggs.items()
        }
        return (
            join_on(windowed_df, carry_df, partition_cols, "left")
            .withColumns(combined_cols)
            .select(windowed_df.columns)
        )

    def _windowed(
        self,
        rows: DataFrame,
        partition_cols: list[str],
        aggs: dict[str, WindowAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        return rows.withColumns(
            {name: agg.within_slice(name, window) for name, agg in aggs.items()}
        )

    def _carries(
        self, hot_df: DataFrame, aggs: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Compute the partial aggregates carried into each slice from the key's other slices."""
        sort_key = F.struct(*self._order)
        summary_df = hot_df.groupBy(*self._keys, self._slice).agg(
            *[
                agg.summarize_slice(name, sort_key).alias(name)
                for name, agg in aggs.items()
            ]
        )
        window = Window.partitionBy(*self._keys).orderBy(self._slice)
        carry_cols = [
            agg.across_slices(name, window).alias(f"_carry_{name}")
            for name, agg in aggs.items()
        ]
        return summary_df.select(*self._keys, self._slice, *carry_cols)
