"""Skew-tolerant window functions over each key's poll history.

A plain window would sort a key's entire history in one task. Instead, hot keys are split into one-minute
slices, and oversized minutes are split further at sampled range boundaries. Windows run within slices,
and values are carried across slices through one summary row per slice. Other keys are not split.
In both cases the rows are shuffled once and sorted once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    dense_rank,
    expr,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from coinassay.functions.numbers import as_column
from coinassay.functions.times import (
    MICROS_PER_MINUTE,
    to_micros,
    micros_between,
    period_number,
)
from coinassay.operators import skew
from coinassay.operators.frames import POLL_ORDER, get_latest_per_key
from coinassay.session import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following the current row.

    ``over`` evaluates it for a named column over an ordered window of either rows or slice summaries.
    ``summary`` reduces a slice's values, given their sort order, to a partial aggregate, and
    ``combine`` merges the result within a row's slice with the result carried from other slices.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def preceding_max(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the maximum value in preceding rows."""
    return RunningAggregate(
        as_column(value),
        over=lambda name, window: F.max(name).over(_preceding_frame(window)),
        summary=lambda name, order: F.max(name),
        combine=greatest,
    )


def preceding_count() -> RunningAggregate:
    """Build an aggregate for the number of preceding rows."""
    return RunningAggregate(
        lit(1),
        over=lambda name, window: zeroifnull(
            F.sum(name).over(_preceding_frame(window))
        ),
        summary=lambda name, order: F.sum(name),
        combine=lambda local_count, offset: local_count + zeroifnull(offset),
    )


def last_non_null_before(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return RunningAggregate(
        as_column(value),
        over=lambda name, window: expr(f"lag(`{name}`) IGNORE NULLS").over(window),
        summary=lambda name, order: max_by(name, when(isnotnull(name), order)),
        combine=coalesce,
    )


def first_non_null_after(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the first non-null value after the current row."""
    return RunningAggregate(
        as_column(value),
        over=lambda name, window: expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        summary=lambda name, order: min_by(name, when(isnotnull(name), order)),
        combine=coalesce,
    )


def _range_bucket_index(df: DataFrame, order: Sequence[str]) -> Column:
    """Sample about one range boundary per split from ``df`` and find each row's bucket by binary search."""
    sort_key = array(
        unix_micros(order[0]), *[col(name).cast("bigint") for name in order[1:]]
    )
    hashed_df = df.select(sort_key.alias("place"), xxhash64(sort_key).alias("lot"))
    samples = (
        hashed_df.filter(pmod("lot", lit(skew.ROWS_PER_PIECE)) == 0)
        .orderBy("lot")
        .limit(skew.MAX_SPLIT_POINTS)
        .collect()
    )
    boundaries = from_json(
        lit(json.dumps(sorted(row.place for row in samples))), "array<array<bigint>>"
    )
    strides = lit([2**power for power in range(len(samples).bit_length(), -1, -1)])

    def advance_index(index: Column, stride: Column) -> Column:
        return when(
            get(boundaries, index + stride - 1) <= sort_key, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance_index)


@dataclass(frozen=True, eq=False)
class Timeline:
    """Rows partitioned by non-null key and sorted by ``order``: a timestamp, then integers. Only duplicates may tie."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot: skew.HotKeys
    divides_instants: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = POLL_ORDER,
        *,
        outline: DataFrame | None = None,
        size: int | None = None,
    ) -> Timeline:
        """Build a timeline, splitting hot keys into slices. Duplicate rows may or may not be retained.

        ``outline`` is a cheaper DataFrame to scan for hot keys, with the keys and timestamps of
        approximately the same rows. ``size`` is the row count, if known.
        """
        slice_id = period_number(order[0], MICROS_PER_MINUTE)
        minute_keys = [*keys, slice_id]
        hot_keys, hot_minutes = skew.detect_hot_keys_by_grouping(
            df if outline is None else outline, keys, minute_keys, size=size
        )
        if hot_minutes:
            # Deduplicate first, because range boundaries cannot separate identical rows.
            df, _ = materialize(df.distinct())
            slice_id += _range_bucket_index(
                df.filter(hot_minutes.include(minute_keys)), order
            )
        return cls(
            df.withColumn("_slice", when(hot_keys.include(keys), slice_id)),
            keys,
            order,
            hot_keys,
            bool(hot_minutes),
        )

    @property
    def _part(self) -> list[str]:
        return [*self.keys, "_slice"] if self.hot else [*self.keys]

    @property
    def same_slice(self) -> WindowSpec:
        """A window matching the timeline's partitioning, so it needs no additional shuffle."""
        return Window.partitionBy(*self._part)

    @property
    def _in_order(self) -> WindowSpec:
        return self.same_slice.orderBy(*self.order)

    def _last_per(self, sort_key: Column) -> Timeline:
        is_last = ~lead(sort_key).over(self._in_order).eqNullSafe(sort_key)
        return replace(
            self,
            rows=self.rows.withColumn("_is_last", is_last)
            .filter("_is_last")
            .drop("_is_last"),
        )

    def without_copies(self) -> Timeline:
        """Deduplicate rows. Duplicates are adjacent within a slice, so no additional shuffle is needed."""
        return self._last_per(struct(*self.order))

    def corrected(self) -> Timeline:
        """Keep the last row per key and timestamp, so corrections supersede the original records."""
        timestamp_col = self.order[0]
        if self.divides_instants:
            return replace(
                self,
                rows=get_latest_per_key(
                    self.rows, [*self.keys, timestamp_col], self.order
                ),
            )
        return self._last_per(col(timestamp_col))

    def with_running(self, **columns: RunningAggregate) -> DataFrame:
        """Return the rows with a column added for each running aggregate."""
        df = self.rows.withColumns({name: agg.value for name, agg in columns.items()})
        window_exprs = {
            name: agg.over(name, self._in_order) for name, agg in columns.items()
        }
        if not self.hot:
            return df.withColumns(window_exprs)

        summary_exprs = [
            agg.summary(name, struct(*self.order)).alias(name)
            for name, agg in columns.items()
        ]
        slice_summary_df = (
            df.filter(self.hot.include(self.keys))
            .groupBy(*self._part)
            .agg(*summary_exprs)
        )
        # A key has at most one slice per minute and range boundary, which bounds this window's size.
        cross_slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carried_df = slice_summary_df.select(
            *self._part,
            *[
                agg.over(name, cross_slice_window).alias(f"_carried_{name}")
                for name, agg in columns.items()
            ],
        )
        # A hash join on the window's partition keys adds neither a shuffle nor a sort.
        joined_df = df.join(
            carried_df.hint("shuffle_hash"), self._part, "left"
        ).withColumns(window_exprs)
        combined_exprs = [
            agg.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, agg in columns.items()
        ]
        return joined_df.select(*self.rows.columns, *combined_exprs)

    def equal_runs(
        self, value_columns: Sequence[str], min_duration: timedelta = timedelta(0)
    ) -> DataFrame:
        """Return one row per maximal run of a key's consecutive rows with equal ``value_columns``.

        Runs shorter than ``min_duration`` are dropped. ``first_at`` and ``last_at`` are the run's first and
        last timestamps, ``length`` is its deduplicated row count, and ``is_last`` marks the key's final run.
        """
        meets_min_duration = micros_between("first_at", "last_at") >= to_micros(
            min_duration
        )
        runs_df = self._runs_in_slices(value_columns, keep_single_rows=not min_duration)
        if self.hot:
            on_slice_boundary = isnotnull("_slice") & (
                (col("_run") == 1) | col("is_last")
            )
            runs_df = self._stitched(
                runs_df.filter(meets_min_duration | on_slice_boundary), value_columns
            )
        return runs_df.filter(meets_min_duration).select(
            *self.keys, *value_columns, "first_at", "last_at", "length", "is_last"
        )

    def _runs_in_slices(
        self, value_columns: Sequence[str], keep_single_rows: bool
    ) -> DataFrame:
        """Find runs within each slice. Only a run's first and last rows are needed, so only those are aggregated."""
        value = struct(*value_columns)
        timestamp_col = self.order[0]
        prev_value = col("_before")
        next_value = col("_after")
        is_start = ~value.eqNullSafe(prev_value)
        is_end = ~value.eqNullSafe(next_value)
        keep_row = (
            is_start | is_end
            if keep_single_rows
            else (is_start != is_end) | prev_value.isNull() | next_value.isNull()
        )
        cumulative_window = self._in_order.rowsBetween(Window.unboundedPreceding, 0)
        window_functions = {
            "_before": lag(value),
            "_after": lead(value),
            "_place": dense_rank(),
        }
        return (
            self.rows.withColumns(
                {
                    name: function.over(self._in_order)
                    for name, function in window_functions.items()
                }
            )
            .filter(keep_row)
            .withColumn("_run", count_if(is_start).over(cumulative_window))
            .groupBy(*self._part, "_run", *value_columns)
            .agg(
                F.min(timestamp_col).alias("first_at"),
                F.max(timestamp_col).alias("last_at"),
                (F.max("_place") - F.min("_place") + 1).cast("bigint").alias("length"),
                F.max(next_value.isNull()).alias("is_last"),
            )
        )

    def _stitched(self, runs_df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
        """Merge runs that span slices. Only a slice's first and last runs can; the rest stay partitioned by slice."""
        value = struct(*value_columns)
        is_first_run = col("_run") == 1
        merge_window = Window.partitionBy(*self.keys, "_lane").orderBy("_slice", "_run")
        return (
            runs_df.withColumn(
                "_lane", when(~is_first_run & ~col("is_last"), col("_slice"))
            )
            .withColumns(
                {
                    "_starts": ~(
                        is_first_run & value.eqNullSafe(lag(value).over(merge_window))
                    ),
                    "is_last": col("is_last") & isnull(lead("_run").over(merge_window)),
                }
            )
            .withColumn("_whole_run", count_if("_starts").over(merge_window))
            .groupBy(*self.keys, "_lane", "_whole_run", *value_columns)
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("length").alias("length"),
                F.max("is_last").alias("is_last"),
            )
        )
