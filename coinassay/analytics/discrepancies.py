"""Discrepancies between the listing and exchange feeds, which indicate arbitrage opportunities or bad data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    ln,
    max_by,
    min_by,
    signum,
    struct,
    when,
)

from coinassay.functions.market import price_diff_pct
from coinassay.functions.numbers import is_positive, percent
from coinassay.functions.times import to_micros, micros_between
from coinassay.operators.frames import get_latest_values
from coinassay.operators.skew import skew_join
from coinassay.operators.timeline import (
    Timeline,
    preceding_max,
    first_non_null_after,
    last_non_null_before,
)
from coinassay.records import (
    get_daily_closes,
    find_hot_symbols,
    get_latest_quotes,
    select_priced_listings,
    select_quote_keys,
    select_quotes,
)
from coinassay.sources.inputs import market_records, ticker_records

THRESHOLD_PCT = 1.0
SYMBOL_TIME_KEY = ("symbol", "ingestion_timestamp")


def compare_hourly_prices(markets: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compare each coin's last listed price and last quote per clock hour, dropping hours without a quote."""
    listings = get_latest_values(
        select_priced_listings(markets, "symbol", "hour_start"),
        ["coin_id", "hour_start"],
    )
    quotes = get_latest_quotes(tickers, "hour_start")
    hot_keys = find_hot_symbols(markets, "hour_start")
    joined = skew_join(
        listings, quotes, ["symbol", "hour_start"], ["coin_id"], "inner", hot=hot_keys
    )
    return joined.select(
        "coin_id",
        "hour_start",
        "symbol",
        "price_usd",
        "exchange_price_usd",
        price_diff_pct().alias("price_diff_pct"),
    )


def flag_discrepancies(
    comparisons: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Return comparisons whose absolute price difference exceeds the threshold, labelled with the cheaper source."""
    diff_pct = col("price_diff_pct")
    flagged = comparisons.filter(F.abs(diff_pct) > threshold_pct)
    return flagged.withColumn(
        "cheaper_on", when(diff_pct > 0, "exchange").otherwise("listing")
    )


def find_persistent_discrepancies(
    comparisons: DataFrame, threshold_pct: float = THRESHOLD_PCT, min_length: int = 2
) -> DataFrame:
    """Find runs of consecutive comparisons per coin that exceed the threshold in the same direction.

    Each coin has at most one comparison per hour, which bounds the window partition size.
    """
    diff_pct = col("price_diff_pct")
    side = col("side")
    coin_window = Window.partitionBy("coin_id").orderBy("hour_start")
    return (
        comparisons.withColumn(
            "side", when(F.abs(diff_pct) > threshold_pct, signum(diff_pct))
        )
        .withColumn("starts", ~side.eqNullSafe(lag(side).over(coin_window)))
        .withColumn("episode", count_if("starts").over(coin_window))
        .filter(side.isNotNull())
        .groupBy("coin_id", "episode")
        .agg(
            F.min("hour_start").alias("first_hour"),
            F.max("hour_start").alias("last_hour"),
            count("*").alias("comparisons"),
            max_by(diff_pct, F.abs(diff_pct)).alias("peak_diff_pct"),
        )
        .filter(col("comparisons") >= min_length)
        .drop("episode")
    )


def join_nearest_quotes(
    markets: DataFrame, tickers: DataFrame, tolerance: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Match each priced listing to the nearest quote in time using a bidirectional as-of join.

    Both sources are unioned into one timeline per symbol, and each listing takes the closer of the previous
    and next quotes. This avoids a range join against every quote within ``tolerance``.
    """
    polls = select_priced_listings(markets, "symbol")
    quote = struct(
        col("ingestion_timestamp").alias("quote_time"),
        col("record_id").alias("quote_record_id"),
        "exchange_price_usd",
    )
    quotes = (
        select_quotes(tickers)
        .filter(isnotnull("symbol"))
        .select(*SYMBOL_TIME_KEY, "record_id", quote.alias("quote"))
    )
    # On equal timestamps, sort quotes before listings, with the latest correction first.
    tie_breakers = {
        "is_poll": isnull("quote"),
        "latest_first": bitwise_not("record_id"),
    }
    combined = polls.unionByName(quotes, allowMissingColumns=True).withColumns(
        tie_breakers
    )
    timeline_keys = polls.select(*SYMBOL_TIME_KEY).union(select_quote_keys(tickers))
    with_adjacent = Timeline.of(
        combined,
        ["symbol"],
        ["ingestion_timestamp", *tie_breakers],
        outline=timeline_keys,
    ).with_running(
        before=preceding_max("quote"),
        after=first_non_null_after("quote"),
        poll_before=last_non_null_before(when(col("is_poll"), col("record_id"))),
    )
    micros_since_prev = micros_between("before.quote_time", "ingestion_timestamp")
    micros_until_next = micros_between("ingestion_timestamp", "after.quote_time")
    nearest = coalesce(
        when(
            micros_since_prev <= least(micros_until_next, lit(to_micros(tolerance))),
            col("before"),
        ),
        when(micros_until_next <= to_micros(tolerance), col("after")),
    )
    deduplicated_polls = with_adjacent.filter(
        col("is_poll") & ~col("poll_before").eqNullSafe(col("record_id"))
    )
    return deduplicated_polls.withColumn("nearest", nearest).select(
        "record_id",
        "coin_id",
        "ingestion_timestamp",
        "price_usd",
        "nearest.quote_record_id",
        "nearest.quote_time",
        "nearest.exchange_price_usd",
        price_diff_pct(quoted="nearest.exchange_price_usd").alias("price_diff_pct"),
    )


def compare_exchange_turnover(markets: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compare each pair's daily USD turnover with the turnover that the listing reports for its coin.

    If several coins share a symbol, the pair is matched to the coin with the closest price.
    """
    closes = get_daily_closes(markets, "symbol", "total_volume").filter(
        is_positive("total_volume")
    )
    quotes = get_latest_quotes(tickers, "date", "exchange_volume_24h").filter(
        col("exchange_volume_24h") >= 0
    )
    price_distance = F.abs(ln(col("price_usd") / col("exchange_price_usd")))
    coin_volumes = struct(
        "coin_id",
        col("total_volume").alias("listed_volume_usd"),
        (col("exchange_volume_24h") * col("exchange_price_usd")).alias(
            "exchange_volume_usd"
        ),
    )
    return (
        skew_join(
            closes,
            quotes,
            ["symbol", "date"],
            ["coin_id"],
            "inner",
            hot=find_hot_symbols(markets, "date"),
        )
        .groupBy("date", "symbol")
        .agg(min_by(coin_volumes, struct(price_distance, "coin_id")).alias("coin"))
        .select("date", "symbol", "coin.*")
        .withColumn(
            "exchange_share_pct", percent("exchange_volume_usd", "listed_volume_usd")
        )
    )


def price_discrepancy_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours when a coin's listed and exchange prices differed by over 1%, with the cheaper source."""
    return flag_discrepancies(
        compare_hourly_prices(
            market_records(spark, data_dir), ticker_records(spark, data_dir)
        )
    )


def discrepancy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrepancies above 1% that persisted in the same direction for at least two comparisons."""
    return find_persistent_discrepancies(
        compare_hourly_prices(
            market_records(spark, data_dir), ticker_records(spark, data_dir)
        )
    )


def nearest_quote_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listed price with the nearest exchange quote within one hour."""
    return join_nearest_quotes(
        market_records(spark, data_dir), ticker_records(spark, data_dir)
    )


def exchange_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exchange pair's share of its coin's listed daily turnover; over 100% indicates bad data."""
    return compare_exchange_turnover(
        market_records(spark, data_dir), ticker_records(spark, data_dir)
    )
