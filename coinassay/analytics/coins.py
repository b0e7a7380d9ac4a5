"""Per-coin time series analytics.

Windows partitioned by coin run over daily closes, so they hold one row per day regardless of poll frequency.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    desc,
    element_at,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    when,
)

from coinassay.functions.market import pct_change
from coinassay.functions.numbers import correlation, is_positive
from coinassay.operators.frames import get_latest_values, filter_latest_date
from coinassay.operators.ranking import get_top_n_per_group
from coinassay.operators.timeline import Timeline, preceding_max
from coinassay.records import (
    daily_window,
    get_daily_closes,
    select_priced_listings,
    with_log_return,
)
from coinassay.session import materialize
from coinassay.sources.inputs import market_records

MIN_RETURN_DAYS = 10
MAX_MATRIX_COINS = 1000
CLOSES_PER_CHUNK = 64

TREND_POINT = """struct<
    date: date, price_usd: double, ema_fast: double, ema_slow: double, trend_ratio: double, signal_ratio: double>"""


def forward_fill_prices(markets: DataFrame) -> DataFrame:
    """Forward-fill prices to one row per coin and calendar day between the coin's first and last close."""
    intervals = get_daily_closes(markets).withColumns(
        {
            "days_held": coalesce(
                datediff(lead("date").over(daily_window()), "date"), lit(1)
            ),
            "price_before": lag("price_usd").over(daily_window()),
        }
    )
    filled = intervals.withColumn(
        "days_carried", explode(sequence(lit(0), col("days_held") - 1))
    )
    return_pct = (col("price_usd") / col("price_before") - 1) * 100
    return filled.select(
        "coin_id",
        date_add("date", "days_carried").alias("date"),
        "price_usd",
        "days_carried",
        when(col("days_carried") == 0, return_pct).otherwise(0.0).alias("return_pct"),
    )


def compute_rolling_stats(
    markets: DataFrame, window_days: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Compute each coin's rolling mean price and standard deviation of log returns over calendar-day windows."""
    windows = {days: daily_window().rangeBetween(1 - days, 0) for days in window_days}
    return with_log_return(get_daily_closes(markets)).select(
        "coin_id",
        "date",
        "price_usd",
        "log_return",
        *[
            avg("price_usd").over(window).alias(f"avg_{days}d")
            for days, window in windows.items()
        ],
        *[
            stddev_samp("log_return").over(window).alias(f"volatility_{days}d")
            for days, window in windows.items()
        ],
    )


def find_new_highs(markets: DataFrame) -> DataFrame:
    """Return polls priced above all earlier prices and reported highs. Duplicates never count as new highs."""
    timeline = Timeline.of(
        select_priced_listings(markets, "all_time_high_usd"), ["coin_id"]
    )
    highs = timeline.with_running(
        previous_high=preceding_max(greatest("price_usd", "all_time_high_usd"))
    )
    return highs.filter(col("price_usd") > col("previous_high")).select(
        "record_id",
        "coin_id",
        "ingestion_timestamp",
        "price_usd",
        "previous_high",
        pct_change("previous_high", "price_usd").alias("excess_pct"),
    )


def find_volume_spikes(
    markets: DataFrame,
    lookback_days: int = 14,
    min_history: int = 5,
    factor: float = 3.0,
) -> DataFrame:
    """Return daily closes whose volume exceeds ``factor`` times the coin's median over the preceding days."""
    closes = get_daily_closes(markets, "total_volume").filter(
        is_positive("total_volume")
    )
    # The array is bounded: at most one volume per day in the lookback window.
    history = sort_array(
        collect_list("total_volume").over(
            daily_window().rangeBetween(-lookback_days, -1)
        )
    )
    history_size = size("history")
    middle_values = [
        get("history", ((history_size + offset) / 2).cast("int")) for offset in (-1, 0)
    ]
    return (
        closes.withColumn("history", history)
        .select(
            "coin_id",
            "date",
            col("total_volume").alias("volume_usd"),
            ((middle_values[0] + middle_values[1]) / 2).alias("usual_volume_usd"),
            history_size.alias("history_days"),
        )
        .filter(
            (col("history_days") >= min_history)
            & (col("volume_usd") > factor * col("usual_volume_usd"))
        )
        .withColumn("spike_ratio", col("volume_usd") / col("usual_volume_usd"))
    )


def compute_betas(markets: DataFrame, min_days: int = MIN_RETURN_DAYS) -> DataFrame:
    """Fit a least-squares regression of each coin's daily log returns on the equal-weighted market return."""
    returns = with_log_return(get_daily_closes(markets)).filter(isnotnull("log_return"))
    market_returns = returns.groupBy("date").agg(
        avg("log_return").alias("market_return")
    )
    has_market_variance = F.min("market_return") < F.max("market_return")
    # Market returns have one row per date, so they are small enough to broadcast.
    return (
        returns.join(broadcast(market_returns), "date")
        .groupBy("coin_id")
        .agg(
            count("*").alias("days"),
            when(has_market_variance, regr_slope("log_return", "market_return")).alias(
                "beta"
            ),
            when(
                has_market_variance, regr_intercept("log_return", "market_return")
            ).alias("alpha"),
            correlation("log_return", "market_return").alias("correlation"),
        )
        .filter(col("days") >= min_days)
    )


def compute_return_correlations(
    markets: DataFrame, top_n: int = 100, min_days: int = MIN_RETURN_DAYS
) -> DataFrame:
    """Compute pairwise return correlations for the ``top_n`` coins by market cap on the latest date.

    The matrix is quadratic in ``top_n``, not in the input size: other coins are filtered out before any shuffle.
    """
    if top_n > MAX_MATRIX_COINS:
        raise ValueError(
            f"A matrix of {top_n} coins is too large; search for each coin's neighbours instead"
        )
    latest = filter_latest_date(select_priced_listings(markets, "market_cap"))
    market_caps = get_latest_values(latest, ["coin_id"]).filter(isnotnull("market_cap"))
    universe = get_top_n_per_group(
        market_caps, top_n, [desc("market_cap"), "coin_id"]
    ).select(col("coin_id").alias("id"))
    closes = get_daily_closes(markets.join(broadcast(universe), "id", "left_semi"))
    returns, _ = materialize(
        with_log_return(closes).select("date", "coin_id", "log_return").dropna()
    )
    pairs = returns.toDF("date", "coin_a", "return_a").join(
        returns.toDF("date", "coin_b", "return_b"), "date"
    )
    return (
        pairs.filter(col("coin_a") < col("coin_b"))
        .groupBy("coin_a", "coin_b")
        .agg(
            count("*").alias("days"),
            correlation("return_a", "return_b").alias("correlation"),
        )
        .filter(col("days") >= min_days)
    )


def _scan_array(
    items: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return a prefix scan of the array: ``initial`` followed by the accumulator after each item."""
    return aggregate(
        items,
        array(initial),
        lambda acc, item: array_append(acc, merge(element_at(acc, -1), item)),
    )


def compute_price_trends(
    markets: DataFrame, fast_span: int = 12, slow_span: int = 26, signal_span: int = 9
) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs), their ratio and its signal line for each close.

    An EMA is recursive, which window functions cannot express, so each coin's daily closes are collected
    into an array and scanned. A scan copies its accumulated results at every step. To limit that cost, an
    outer scan keeps only the state before each chunk of closes, and short scans then fill in the chunks.
    """

    def update_ema(previous: Column, value: Column, span: int) -> Column:
        return coalesce(previous + 2 / (span + 1) * (value - previous), value)

    def update_trend(state: Column, close: Column) -> Column:
        ema_fast = update_ema(state.ema_fast, close.price_usd, fast_span)
        ema_slow = update_ema(state.ema_slow, close.price_usd, slow_span)
        ratio = ema_fast / ema_slow
        signal_ratio = update_ema(state.signal_ratio, ratio, signal_span)
        return struct(
            close.date, close.price_usd, ema_fast, ema_slow, ratio, signal_ratio
        ).cast(TREND_POINT)

    closes = sort_array(collect_list(struct("date", "price_usd")))
    offsets = sequence(lit(1), size("closes"), lit(CLOSES_PER_CHUNK))
    chunks_except_last = F.slice("chunk", 1, size("chunk") - 1)
    initial_state = lit(None).cast(TREND_POINT)
    points = F.slice(
        _scan_array(col("chunk"), col("before"), update_trend), 2, CLOSES_PER_CHUNK
    )
    return (
        get_daily_closes(markets)
        .groupBy("coin_id")
        .agg(closes.alias("closes"))
        .withColumn(
            "chunk",
            transform(
                offsets, lambda offset: F.slice("closes", offset, CLOSES_PER_CHUNK)
            ),
        )
        .withColumn(
            "before",
            _scan_array(
                chunks_except_last,
                initial_state,
                lambda acc, chunk: aggregate(chunk, acc, update_trend),
            ),
        )
        .select("coin_id", inline(arrays_zip("chunk", "before")))
        .select("coin_id", inline(points))
    )


def daily_price_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices and returns per coin, forward-filling missing days with the last close."""
    return forward_fill_prices(market_records(spark, data_dir))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's mean price and realised volatility over the trailing 7 and 30 calendar days."""
    return compute_rolling_stats(market_records(spark, data_dir))


def all_time_high_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls where a coin's price exceeded all of its earlier prices and reported highs."""
    return find_new_highs(market_records(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a coin's volume exceeded three times its median over the previous 14 days."""
    return find_volume_spikes(market_records(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's beta against the mean daily return of all coins."""
    return compute_betas(market_records(spark, data_dir))


def top_coin_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of daily returns for the 100 largest coins on the latest date."""
    return compute_return_correlations(market_records(spark, data_dir))


def smoothed_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's 12- and 26-day EMAs, their ratio and its 9-day signal line."""
    return compute_price_trends(market_records(spark, data_dir))
