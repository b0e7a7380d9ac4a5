"""Price movement models: move size regression, coin similarity and PCA return factors."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_remove,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    covar_pop,
    element_at,
    flatten,
    get,
    hypot,
    isnotnull,
    lit,
    ln,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from coinassay.functions.numbers import is_positive, zero_if_null
from coinassay.functions.times import collect_distinct_dates
from coinassay.operators.neighbours import find_nearest_neighbours
from coinassay.records import get_daily_closes, select_priced_listings
from coinassay.session import materialize
from coinassay.sources.inputs import market_records

# Variance ratios below this threshold are floating-point noise.
EPSILON = 1e-12

FACTOR_SCHEMA = pa.schema(
    {
        "factor": pa.int32(),
        "date": pa.date32(),
        "loading": pa.float64(),
        "explained_share": pa.float64(),
    }
)


def get_valid_closes(markets: DataFrame) -> DataFrame:
    """Return daily closes with a non-null 24-hour change and positive volume and market cap."""
    closes = get_daily_closes(markets, "change_24h", "total_volume", "market_cap")
    return closes.filter(
        isnotnull("change_24h")
        & is_positive("total_volume")
        & is_positive("market_cap")
    )


def fit_move_size(markets: DataFrame) -> DataFrame:
    """Regress absolute daily change on log volume and log market cap, using single-pass closed-form OLS."""
    examples = get_valid_closes(markets).select(
        ln("total_volume").alias("v"),
        ln("market_cap").alias("c"),
        F.abs("change_24h").alias("y"),
    )
    moments = examples.agg(
        F.count("*").alias("examples"),
        *[avg(name).alias(name) for name in "vcy"],
        *[
            covar_pop(*pair).alias(pair)
            for pair in ("vv", "vc", "cc", "vy", "cy", "yy")
        ],
    )
    v, c, y, vv, vc, cc, vy, cy, yy = map(col, moments.columns[1:])
    determinant = when(vv * cc - vc * vc > EPSILON * vv * cc, vv * cc - vc * vc)
    volume_slope = (vy * cc - cy * vc) / determinant
    cap_slope = (cy * vv - vy * vc) / determinant
    return moments.select(
        "examples",
        (y - volume_slope * v - cap_slope * c).alias("intercept"),
        volume_slope.alias("log_volume_coef"),
        cap_slope.alias("log_cap_coef"),
        try_divide(volume_slope * vy + cap_slope * cy, yy).alias("r_squared"),
    )


def build_change_vectors(markets: DataFrame) -> tuple[DataFrame, list[date]]:
    """Return a zero-filled ``vector`` of 24-hour changes per coin, and the dates with closes that index it."""
    dates = collect_distinct_dates(select_priced_listings(markets, "date"))
    calendar = pa.table(
        {
            "date": pa.array(dates, pa.date32()),
            "place": pa.array(range(len(dates)), pa.int32()),
        }
    )
    date_lookup = broadcast(markets.sparkSession.createDataFrame(calendar))
    closes = get_daily_closes(markets, "change_24h").join(date_lookup, "date")
    entry = struct("place", zero_if_null("change_24h").alias("change"))
    series = closes.groupBy("coin_id").agg(
        sort_array(collect_list(entry)).alias("entries")
    )

    def zeros(count: Column) -> Column:
        return array_repeat(lit(0.0), count)

    def fill_preceding_gap(entry: Column, index: Column) -> Column:
        gap = entry.place - coalesce(get("entries", index - 1).place, lit(-1)) - 1
        return array_append(zeros(gap), entry.change)

    trailing_zeros = zeros(len(dates) - 1 - element_at("entries", -1).place)
    vector = concat(flatten(transform("entries", fill_preceding_gap)), trailing_zeros)
    return series.select("coin_id", vector.alias("vector")), dates


def find_similar_coins(
    markets: DataFrame, count: int = 5, min_moves: int = 14, tolerance: float = 0.015
) -> DataFrame:
    """Find each coin's ``count`` approximate nearest neighbours, using only coins that moved on ``min_moves`` dates or more."""
    vectors, _ = build_change_vectors(markets)
    active_coins = vectors.filter(size(array_remove("vector", 0.0)) >= min_moves)
    with_norm = active_coins.withColumn("norm", aggregate("vector", lit(0.0), hypot))
    unit_vector = transform("vector", lambda change: change / col("norm"))
    points = with_norm.select(col("coin_id").alias("id"), unit_vector.alias("vector"))
    return find_nearest_neighbours(points, count, tolerance).select(
        col("id").alias("coin_id"),
        "position",
        col("neighbour").alias("similar_coin_id"),
        "similarity",
    )


def compute_return_factors(markets: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute the top ``num_factors`` principal components of the daily changes, with one loading per date.

    The coin vectors are aggregated into a date-by-date covariance matrix; only that matrix is decomposed.
    """
    vectors, dates = build_change_vectors(markets)
    # If all vectors are identical, the only variance is floating-point noise, which would yield a spurious factor.
    vectors, stats = materialize(
        vectors.select("vector"), varies=F.min("vector") < F.max("vector")
    )
    loadings = []
    if stats["varies"]:
        matrix = vectors.select(array_to_vector("vector").alias("changes"))
        model = PCA(k=min(num_factors, len(dates)), inputCol="changes").fit(matrix)
        for factor, (component, variance_ratio) in enumerate(
            zip(model.pc.toArray().T, model.explainedVariance), start=1
        ):
            if variance_ratio > EPSILON:
                max_abs_idx = np.argmax(
                    np.abs(component) >= np.abs(component).max() - EPSILON
                )
                sign_normalized = component * np.sign(component[max_abs_idx])
                loadings += [
                    (factor, day, loading, variance_ratio)
                    for day, loading in zip(dates, sign_normalized)
                ]
    rows = [dict(zip(FACTOR_SCHEMA.names, row)) for row in loadings]
    return markets.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, FACTOR_SCHEMA)
    )


def volume_change_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress absolute daily price change on volume, controlling for market cap."""
    return fit_move_size(market_records(spark, data_dir))


def approx_similar_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's five approximate nearest neighbours by cosine similarity of daily changes."""
    return find_similar_coins(market_records(spark, data_dir))


def market_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three principal components that explain the most variance in daily changes across coins."""
    return compute_return_factors(market_records(spark, data_dir))
