"""Data quality jobs for the symbol join key, which is neither unique nor stable over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    struct,
    upper,
    when,
)

from coinassay.functions.market import pct_change
from coinassay.functions.numbers import zero_if_null, percent, positive_or_null
from coinassay.operators.components import connected_components
from coinassay.operators.skew import detect_hot_keys, skew_join
from coinassay.records import (
    daily_window,
    get_daily_closes,
    find_hot_symbols,
    get_latest_quotes,
    select_quote_keys,
    select_quotes,
)
from coinassay.session import materialize
from coinassay.sources.inputs import market_records, ticker_records


def find_shared_symbols(markets: DataFrame) -> DataFrame:
    """Return each date and symbol shared by multiple coins, with the top coin by market cap and the price range."""
    market_cap_desc = struct(isnull("market_cap"), -col("market_cap"), "coin_id")
    return (
        get_daily_closes(markets, "symbol", "market_cap")
        .filter(isnotnull("symbol"))
        .groupBy("date", "symbol")
        .agg(
            count("*").alias("coins"),
            min_by("coin_id", market_cap_desc).alias("leading_coin_id"),
            F.min("price_usd").alias("min_price_usd"),
            F.max("price_usd").alias("max_price_usd"),
        )
        .filter(col("coins") > 1)
    )


def find_duplicate_quote_keys(tickers: DataFrame) -> DataFrame:
    """Return the (symbol, poll time) keys that have multiple quotes, with statistics on how the quotes differ."""
    key_columns = ["symbol", "ingestion_timestamp"]
    records = select_quotes(tickers, "pair")
    if not detect_hot_keys(select_quote_keys(tickers), key_columns):
        # Nearly all keys are unique. Filtering them out with one window keeps them out of three aggregations.
        records = (
            records.withColumn(
                "rows", count("*").over(Window.partitionBy(*key_columns))
            )
            .filter("rows > 1")
            .drop("rows")
        )
    # Redeliveries are exact duplicates, so after deduplication only the pair spellings need a distinct count.
    records = records.groupBy(*records.columns).agg(count("*").alias("copies"))
    return (
        records.groupBy(*key_columns)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("records"),
            count_distinct("pair").alias("spellings"),
            F.min("exchange_price_usd").alias("min_price"),
            F.max("exchange_price_usd").alias("max_price"),
            when(count("*") == 1, "redelivery").otherwise("conflict").alias("kind"),
            F.max("record_id").alias("winning_record_id"),
        )
        .filter(col("row_count") > 1)
    )


def compute_match_coverage(markets: DataFrame, tickers: DataFrame) -> DataFrame:
    """Count, per date, the coins with and without a quote and the quoted symbols that match no coin.

    The sources are unioned and aggregated by date and symbol, which avoids a skewed join on hot symbols.
    """
    closes = get_daily_closes(markets, "symbol", "market_cap").select(
        "date",
        "symbol",
        lit(1).alias("coins"),
        positive_or_null("market_cap").alias("cap"),
        lit(0).alias("quotes"),
    )
    quotes = select_quotes(tickers, "date").select(
        "date", "symbol", lit(0), lit(None), lit(1)
    )
    symbols = closes.union(quotes).groupBy("date", "symbol")
    symbols = symbols.agg(
        *[F.sum(name).alias(name) for name in ("coins", "cap", "quotes")]
    )
    has_quote = col("quotes") > 0
    return symbols.groupBy("date").agg(
        F.sum(when(has_quote, col("coins")).otherwise(0)).alias("matched_coins"),
        F.sum(when(~has_quote, col("coins")).otherwise(0)).alias("unmatched_coins"),
        count_if(has_quote).alias("ticker_symbols"),
        count_if(has_quote & (col("coins") == 0)).alias("unused_symbols"),
        percent(zero_if_null(F.sum(when(has_quote, col("cap")))), F.sum("cap")).alias(
            "matched_cap_pct"
        ),
    )


def find_alias_groups(markets: DataFrame) -> DataFrame:
    """Assign each coin to its connected component in the graph of coins that share a symbol.

    For each of its symbols, a coin gets one edge to the anchor (the lowest coin ID), not one to every other coin.
    """
    coin_symbols = markets.select(
        col("id").alias("coin_id"), upper("symbol").alias("symbol")
    )
    distinct_coin_symbols, metrics = materialize(coin_symbols.distinct())
    coins_with_symbol = distinct_coin_symbols.filter(isnotnull("symbol"))
    anchors = coins_with_symbol.groupBy("symbol").agg(F.min("coin_id").alias("anchor"))
    edges = skew_join(
        coins_with_symbol,
        anchors,
        ["symbol"],
        ["coin_id"],
        "inner",
        table_rows=metrics["rows"],
    )
    groups = connected_components(edges.select("coin_id", "anchor")).toDF(
        "coin_id", "group_id"
    )

    # Count each symbol once by attributing it to its anchor, which is always in the same group.
    symbol_counts = distinct_coin_symbols.select(
        "coin_id", lit(0).alias("symbols")
    ).union(anchors.select("anchor", lit(1)))
    coins = (
        symbol_counts.groupBy("coin_id")
        .agg(F.sum("symbols").alias("symbols"))
        .join(groups, "coin_id", "left")
        .withColumn("group_id", coalesce("group_id", "coin_id"))
    )
    totals = coins.groupBy("group_id").agg(
        count("*").alias("group_coins"), F.sum("symbols").alias("group_symbols")
    )
    joined = skew_join(
        coins, totals, ["group_id"], ["coin_id"], table_rows=metrics["rows"]
    )
    return joined.select("coin_id", "group_id", "group_coins", "group_symbols")


def resolve_traded_coins(
    markets: DataFrame, tickers: DataFrame, tolerance_pct: float = 5.0
) -> DataFrame:
    """Return the date ranges in which a symbol's quotes map to one coin, resolved daily as symbols get reassigned.

    A close matches if it is within the tolerance of that date's latest quote. Each date resolves to the matching
    coin, or to null if there is none. If several match, the one with the largest market cap is chosen and the
    date counts toward ``ambiguous_days``.
    ``false_matches`` counts the closes that join to a quote by symbol but fall outside the tolerance.
    """
    closes = get_daily_closes(markets, "symbol", "market_cap")
    quotes = get_latest_quotes(tickers, "date")
    within_tolerance = (
        F.abs(pct_change("price_usd", "exchange_price_usd")) <= tolerance_pct
    )
    market_cap_desc = when(
        within_tolerance, struct(isnull("market_cap"), -col("market_cap"), "coin_id")
    )
    daily_matches = (
        skew_join(
            closes,
            quotes,
            ["symbol", "date"],
            ["coin_id"],
            "inner",
            hot=find_hot_symbols(markets, "date"),
        )
        .groupBy("symbol", "date")
        .agg(
            min_by("coin_id", market_cap_desc).alias("coin_id"),
            count("*").alias("candidates"),
            count_if(within_tolerance).alias("agreeing"),
        )
    )
    return (
        daily_matches.withColumn(
            "changes",
            ~col("coin_id").eqNullSafe(lag("coin_id").over(daily_window("symbol"))),
        )
        .withColumn("period", count_if("changes").over(daily_window("symbol")))
        .groupBy("symbol", "period", "coin_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("days"),
            count_if(col("agreeing") > 1).alias("ambiguous_days"),
            F.sum(col("candidates") - col("agreeing")).alias("false_matches"),
        )
        .drop("period")
    )


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report symbols shared by multiple coins at the daily close, which all join to the same quote."""
    return find_shared_symbols(market_records(spark, data_dir))


def ticker_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report symbols duplicated within an exchange poll, classified as redeliveries or conflicting records."""
    return find_duplicate_quote_keys(ticker_records(spark, data_dir))


def symbol_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily join coverage: the coins and market cap matched to a quote, and the unmatched ticker symbols."""
    return compute_match_coverage(
        market_records(spark, data_dir), ticker_records(spark, data_dir)
    )


def ticker_coin_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each exchange symbol to a coin by comparing prices, and report the date range of each mapping."""
    return resolve_traded_coins(
        market_records(spark, data_dir), ticker_records(spark, data_dir)
    )


def coin_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins that are linked, directly or transitively, by having used the same symbol at any time."""
    return find_alias_groups(market_records(spark, data_dir))
