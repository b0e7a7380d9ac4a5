"""Exact ranks, medians and running totals without sorting a large group in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    rank,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from coinassay.operators import skew
from coinassay.session import materialize


def get_top_n_per_group(
    df: DataFrame,
    limit: int,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``limit`` rows per group with a 1-based ``position``; ``order_by`` must be a total ordering.

    Spark applies the limit in every task before the shuffle, so few rows reach the window.
    """
    if not group_cols:
        df = df.orderBy(*order_by).limit(limit)
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def with_top_rank(
    df: DataFrame,
    value_col: str,
    limit: int,
    group_cols: Sequence[str] = (),
    how: str = "inner",
    dense: bool = False,
) -> DataFrame:
    """Add a ``rank`` by descending ``value_col`` to rows ranked up to ``limit``; ties share a rank.

    Other rows are dropped, or get a null rank with ``how="left"``. The values are ranked separately and
    broadcast-joined back, so tied rows are not shuffled however many there are. The broadcast holds up to
    ``limit`` values per group, so ``group_cols`` should have low cardinality, such as dates.
    """
    values = df.select(*group_cols, value_col).filter(isnotnull(value_col))
    top_values = get_top_n_per_group(
        values.distinct() if dense else values, limit, [desc(value_col)], group_cols
    )
    ranks = top_values.groupBy(*group_cols, value_col).agg(
        F.min("position").alias("rank")
    )
    return df.join(broadcast(ranks), [*group_cols, value_col], how)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _compute_partition_rank_stats(
    partition_cols: Sequence[str], value_col: str
) -> dict[str, Column]:
    desc_window = Window.partitionBy(*partition_cols).orderBy(desc(value_col))
    value = col(value_col).cast("double")
    ahead_count = rank().over(desc_window).cast("bigint") - 1
    tie_count = count("*").over(desc_window) - ahead_count
    return {
        "ahead": ahead_count,
        "ties": tie_count,
        "total": count("*").over(_unbounded_frame(desc_window)),
        "ahead_sum": F.sum(value).over(desc_window) - tie_count * value,
        "ties_sum": tie_count * value,
        "total_sum": F.sum(value).over(_unbounded_frame(desc_window)),
    }


def _with_range_bucket(df: DataFrame, value_col: str, size: int) -> DataFrame:
    """Add ``_band``, a range bucket index that increases with the value. Each odd bucket holds a single split point.

    Split points are sampled from the data, so buckets are roughly equal in size for any distribution,
    and a very frequent value is almost certain to become a split point.
    """
    # Adding zero normalizes -0.0 to 0.0; Bucketizer would otherwise treat them as different values.
    numeric_df = df.withColumn("_number", col(value_col).cast("double") + 0.0)
    sampled_rows = (
        numeric_df.select("_number")
        .sample(min(1 / skew.ROWS_PER_PIECE, skew.MAX_SPLIT_POINTS / size), skew.SEED)
        .collect()
    )
    splits = [-math.inf]
    for split_point in sorted({0.0, *(value for (value,) in sampled_rows)}):
        if (
            splits[-1] < split_point
            and math.nextafter(split_point, math.inf) < math.inf
        ):
            splits += [split_point, math.nextafter(split_point, math.inf)]
    bucketed = Bucketizer(
        splits=[*splits, math.inf], inputCol="_number", outputCol="_band"
    ).transform(numeric_df)
    return bucketed.withColumn("_band", col("_band").cast("int")).drop("_number")


def _compute_bucket_rank_stats(
    bucketed: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each bucket's rank statistics within its group, treating all values in a bucket as tied."""
    desc_window = Window.partitionBy(*group_cols).orderBy(desc("_band"))
    preceding_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_aggs = count("*").alias("ties"), F.sum(col(value_col).cast("double")).alias(
        "ties_sum"
    )
    return (
        bucketed.groupBy(*group_cols, "_band")
        .agg(*bucket_aggs)
        .withColumns(
            {
                "ahead": zeroifnull(F.sum("ties").over(preceding_window)),
                "total": F.sum("ties").over(_unbounded_frame(desc_window)),
                "ahead_sum": zeroifnull(F.sum("ties_sum").over(preceding_window)),
                "total_sum": F.sum("ties_sum").over(_unbounded_frame(desc_window)),
            }
        )
    )


def with_rank_stats(
    df: DataFrame,
    value_col: str,
    row_key: Sequence[str],
    group_cols: Sequence[str] = (),
    *,
    size: int | None = None,
    wanted: Column | None = None,
    needed: DataFrame | None = None,
) -> DataFrame:
    """Add per-group rank statistics by descending ``value_col``, dropping rows where it is null.

    ``ahead`` counts rows with a greater value, ``ties`` rows with the same value (including the current row),
    and ``total`` all rows in the group; ``ahead_sum``, ``ties_sum`` and ``total_sum`` sum their values.
    Ranks, medians and cumulative shares can all be derived from these.

    Input too large for one task is sorted within range buckets, and only one subtotal per bucket is
    accumulated across a group. Rows with a frequent value need no sorting and are salted by ``row_key``.
    The input is scanned several times, so it should be materialized. Pass ``size`` to skip the count:
    it is an approximate row count and must be at least the size of the largest group.

    ``wanted`` is a predicate on the six columns that must hold for a range of values if it holds for any
    value in that range. Buckets that fail it may be pruned to avoid sorting them, as may buckets with
    no row whose ``row_key`` is in ``needed``.
    """
    df = df.filter(isnotnull(value_col))
    size = df.count() if size is None else size
    if size <= skew.ROWS_PER_PIECE:
        return df.withColumns(_compute_partition_rank_stats(group_cols, value_col))

    bucketed = _with_range_bucket(df, value_col, size)
    buckets = _compute_bucket_rank_stats(bucketed, value_col, group_cols)
    if wanted is not None:
        buckets = buckets.filter(wanted)
    if needed is not None:
        needed_buckets = (
            bucketed.join(needed, list(row_key), "left_semi")
            .select(*group_cols, "_band")
            .distinct()
        )
        buckets = buckets.join(needed_buckets, [*group_cols, "_band"], "left_semi")
    local_stats = _compute_partition_rank_stats(
        [*group_cols, "_band", "_scatter"], value_col
    )
    buckets, stats = materialize(
        buckets.select(*group_cols, "_band", struct(*local_stats).alias("_of_band"))
    )
    how = "left" if wanted is None and needed is None else "inner"
    joined = skew.skew_join(
        bucketed,
        buckets,
        [*group_cols, "_band"],
        row_key,
        how,
        table_rows=stats["rows"],
    )

    bucket_stats = col("_of_band")
    all_tied = col("_band").bitwiseAND(1) == 1
    return joined.withColumn("_scatter", when(all_tied, xxhash64(*row_key))).select(
        *df.columns,
        *[
            (bucket_stats[name] + local_stats[name]).alias(name)
            for name in ("ahead", "ahead_sum")
        ],
        *[
            when(all_tied, bucket_stats[name]).otherwise(local_stats[name]).alias(name)
            for name in ("ties", "ties_sum")
        ],
        *[bucket_stats[name].alias(name) for name in ("total", "total_sum")],
    )


def compute_medians(
    df: DataFrame,
    value_col: str,
    row_key: Sequence[str],
    group_cols: Sequence[str],
    size: int | None = None,
) -> DataFrame:
    """Compute each group's exact ``median``: the middle value, or the mean of the two middle values."""
    midpoint = col("total") / 2
    spans_midpoint = (col("ahead") <= midpoint) & (
        col("ahead") + col("ties") >= midpoint
    )
    middle_rows = with_rank_stats(
        df, value_col, row_key, group_cols, size=size, wanted=spans_midpoint
    ).filter(spans_midpoint)
    return middle_rows.groupBy(*group_cols).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median")
    )
