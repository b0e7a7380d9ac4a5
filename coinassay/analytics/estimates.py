"""Approximate exchange feed metrics, using sketches whose size does not grow with the number of pairs or polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_date,
    xxhash64,
)

from coinassay.functions.market import pct_change
from coinassay.records import select_quotes
from coinassay.sources.inputs import ticker_records
from coinassay.storage.lake import Lake
from coinassay.storage.tables import WriteResult

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2**14 registers give a distinct count with a standard error of 0.8%, in 8 kB.
DISTINCT_PRECISION = 14
# Using COUNTERS_PER_SHARE / min_share counters keeps the frequency error below a tenth of min_share.
COUNTERS_PER_SHARE = 40


def estimate_volatility_quantiles(tickers: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of the 24-hour range per date, with an exact count of quotes that have a range."""
    ranges = select_quotes(tickers, "date", "high_24h", "low_24h")
    volatility = pct_change("low_24h", "high_24h")
    daily_stats = ranges.groupBy("date").agg(
        count(volatility).alias("row_count"),
        percentile_approx(volatility, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = [
        get("quantiles", index).alias(name)
        for index, name in enumerate(("p50", "p90", "p99"))
    ]
    return daily_stats.filter(col("row_count") > 0).select(
        "date", "row_count", *quantile_cols
    )


def store_pair_sketches(lake: Lake, tickers: DataFrame) -> WriteResult:
    """Store a HyperLogLog sketch of the priced symbols for each date that ``tickers`` covers."""
    # Hash first because the sketch ignores empty strings, which count as valid symbols here.
    sketch = hll_sketch_agg(xxhash64("symbol"), DISTINCT_PRECISION).alias("sketch")
    return lake.pair_sketches.replace(
        select_quotes(tickers, "date").groupBy("date").agg(sketch)
    )


def estimate_active_pairs(lake: Lake) -> DataFrame:
    """Estimate daily, 7-day and cumulative distinct pairs by merging stored sketches, without rescanning polls."""
    date_window = Window.orderBy(unix_date("date"))
    return lake.pair_sketches.read().select(
        "date",
        hll_sketch_estimate("sketch").alias("pairs_day"),
        hll_sketch_estimate(
            hll_union_agg("sketch").over(date_window.rangeBetween(-6, 0))
        ).alias("pairs_7d"),
        hll_sketch_estimate(hll_union_agg("sketch").over(date_window)).alias(
            "pairs_to_date"
        ),
    )


def find_frequent_pairs(tickers: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters in one pass: all pairs with at least ``min_share`` of the rows, and none below half that."""
    top_k = lit(round(2 / min_share))
    num_counters = lit(round(COUNTERS_PER_SHARE / min_share))
    summary = tickers.agg(
        call_function("approx_top_k", "symbol", top_k, num_counters).alias("leaders"),
        count("*").alias("total_rows"),
    )
    top_pairs = summary.select(
        inline("leaders").alias("symbol", "estimated_rows"), "total_rows"
    )
    return top_pairs.filter(
        col("estimated_rows") >= 0.75 * min_share * col("total_rows")
    )


def approx_volatility_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the 24-hour range across each day's polls."""
    return estimate_volatility_quantiles(ticker_records(spark, data_dir))


def approx_active_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct priced pairs per day, over the trailing week and to date."""
    lake = Lake.scratch(spark)
    store_pair_sketches(lake, ticker_records(spark, data_dir))
    return estimate_active_pairs(lake)


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which pairs make up at least 1% of the feed, without counting every pair."""
    return find_frequent_pairs(ticker_records(spark, data_dir))
