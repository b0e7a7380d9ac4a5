"""DataFrame helpers for deduplication, filtering and reshaping."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, max_by, struct
from pyspark.sql.types import StructType

from coinassay.functions.times import MICROS_PER_DAY, period_start

# Order by poll time, breaking ties by record_id: within a poll, a correction has the higher ID.
POLL_ORDER = ("ingestion_timestamp", "record_id")


def _aggregate_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    latest = max_by(struct(*columns), struct(*order_by)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = POLL_ORDER
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest row according to ``order_by``.

    Uses an aggregate rather than a window: partial aggregation leaves one row per key in each task before
    the shuffle, so neither hot keys nor heavily duplicated rows cause skew.
    """
    return _aggregate_latest(
        df, keys, order_by, [name for name in df.columns if name not in keys]
    )


def get_latest_values(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = POLL_ORDER
) -> DataFrame:
    """Deduplicate like ``get_latest_per_key``, but drop the ``order_by`` columns to avoid shuffling them twice."""
    return _aggregate_latest(
        df,
        keys,
        order_by,
        [name for name in df.columns if name not in (*keys, *order_by)],
    )


def filter_latest_date(df: DataFrame) -> DataFrame:
    """Return the rows ingested on the latest UTC date.

    A scalar subquery computes the start of that date, which Spark pushes down to the scan to skip older row groups.
    """
    latest_day_start = df.agg(
        period_start(F.max("ingestion_timestamp"), MICROS_PER_DAY)
    )
    return df.filter(col("ingestion_timestamp") >= latest_day_start.scalar())


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Pass the rows unchanged through a generator to block predicate pushdown.

    A filter pushed below a projection recomputes an expensive column for every reference to it.
    """
    return df.select(inline(array(struct(*df.columns))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten struct fields into top-level columns: ``roi.times`` becomes ``roi_times``."""

    def iter_leaf_columns(
        schema: StructType, parent_path: tuple[str, ...]
    ) -> Iterator[Column]:
        for field in schema:
            field_path = (*parent_path, field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(field.dataType, field_path)
            else:
                yield col(".".join(f"`{name}`" for name in field_path)).alias(
                    "_".join(field_path)
                )

    return df.select(*iter_leaf_columns(df.schema, ()))
