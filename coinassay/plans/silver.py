"""Silver stage: produce typed rows with valid prices and join both sources into a unified snapshot."""

from __future__ import annotations

from collections.abc import Container
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    try_sum,
)

from coinassay.functions.market import price_diff_pct
from coinassay.functions.numbers import zero_if_null, truncate_to_long
from coinassay.functions.times import ALL_DATES, DateRange
from coinassay.operators.frames import POLL_ORDER, get_latest_per_key, union_all
from coinassay.operators.skew import detect_hot_keys, skew_join
from coinassay.records import (
    LISTING_NUMERIC_FIELDS,
    QUOTE_NUMERIC_FIELDS,
    get_daily_closes,
    find_hot_symbols,
    get_latest_quotes,
    filter_latest_listing_date,
    filter_latest_quote_date,
    filter_by_poll_dates,
    select_priced_listings,
    select_quotes,
)
from coinassay.session import run_in_parallel, materialize
from coinassay.sources.inputs import market_records, ticker_records
from coinassay.storage.lake import Lake
from coinassay.storage.tables import WriteResult

RECORD_ORDER = (*POLL_ORDER, "position")
QUOTE_COLUMNS = ("exchange_price_usd", *QUOTE_NUMERIC_FIELDS, "num_trades_24h")


def _ensure_position_column(raw: DataFrame) -> DataFrame:
    return raw if "position" in raw.columns else raw.withColumn("position", lit(0))


def clean_prices(raw: DataFrame) -> DataFrame:
    """Clean priced listings: truncate market cap and volume to whole dollars and impute missing changes as 0."""
    return select_priced_listings(
        _ensure_position_column(raw),
        "position",
        "symbol",
        "name",
        "date",
        *LISTING_NUMERIC_FIELDS,
    ).select(
        "record_id",
        "position",
        "coin_id",
        "symbol",
        "name",
        "price_usd",
        truncate_to_long("market_cap").alias("market_cap_usd"),
        truncate_to_long("total_volume").alias("volume_24h_usd"),
        *[
            zero_if_null(f"change_{span}").alias(f"price_change_{span}_pct")
            for span in ("24h", "1h", "7d")
        ],
        "circulating_supply",
        "all_time_high_usd",
        "ingestion_timestamp",
        "date",
    )


def clean_tickers(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse the quotes' numeric fields and normalize symbols to match the listings. No values are imputed."""
    quotes = select_quotes(
        _ensure_position_column(raw),
        "position",
        *QUOTE_NUMERIC_FIELDS,
        "num_trades_24h",
        "date",
        *extra_columns,
    )
    return quotes.select(
        "record_id",
        "position",
        "symbol",
        *QUOTE_COLUMNS,
        "ingestion_timestamp",
        "date",
        *extra_columns,
    )


def get_latest_prices(prices: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest cleaned row per coin and ``extra_keys``, dropping rows with a null ``coin_id``."""
    return get_latest_per_key(
        prices.filter(isnotnull("coin_id")), ["coin_id", *extra_keys], RECORD_ORDER
    )


def build_unified_snapshot(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Left join each coin's latest cleaned price to the latest quote for its symbol.

    Each input covers a single date, and the two may differ; ``ticker_date`` identifies stale quotes.
    """
    lineage_columns = [
        col(name).alias(f"ticker_{name}") for name in ("date", "record_id", "position")
    ]
    latest_quotes = get_latest_per_key(tickers, ["symbol"], RECORD_ORDER).select(
        "symbol", *QUOTE_COLUMNS, *lineage_columns
    )
    unified = skew_join(
        get_latest_prices(prices),
        latest_quotes,
        ["symbol"],
        ["coin_id"],
        hot=detect_hot_keys(prices, ["symbol"]),
    )
    return unified.withColumn("price_diff_pct", price_diff_pct())


def build_unified_from_raw(raw_markets: DataFrame, raw_tickers: DataFrame) -> DataFrame:
    """Build the unified snapshot directly from raw rows, for jobs that do not need stored silver tables."""
    markets, tickers = run_in_parallel(
        raw_markets.sparkSession,
        lambda: filter_latest_listing_date(raw_markets),
        lambda: filter_latest_quote_date(raw_tickers),
    )
    return build_unified_snapshot(clean_prices(markets), clean_tickers(tickers))


def load_prices(
    lake: Lake, dates: Container[date] = ALL_DATES, raw: DataFrame | None = None
) -> WriteResult:
    """Overwrite the price table's partitions for ``dates``. A partition with no valid rows left is cleared.

    By default this reads the bronze table, which is already partitioned by date and needs no shuffle.
    Pass ``raw`` to supply the rows for the same dates from another source.
    """
    prices = clean_prices(lake.bronze["markets"].read(dates) if raw is None else raw)
    return lake.prices.replace(prices, dates, regroup=raw is not None)


def load_tickers(
    lake: Lake, dates: Container[date] = ALL_DATES, raw: DataFrame | None = None
) -> WriteResult:
    """Overwrite the ticker table's partitions for ``dates``. See ``load_prices`` for details."""
    tickers = clean_tickers(lake.bronze["tickers"].read(dates) if raw is None else raw)
    return lake.tickers.replace(tickers, dates, regroup=raw is not None)


def reprocess_tickers(lake: Lake, dates: DateRange) -> DataFrame:
    """Reprocess tickers for ``dates`` with the current cleaning rules and report on every date that had rows.

    ``invalid_rows_after`` shows which other partitions still contain rows that those rules would drop.
    """
    counts_before, _ = materialize(
        lake.tickers.read().groupBy("date").agg(count("*").alias("rows_before"))
    )
    load_tickers(lake, dates)
    is_invalid = ~coalesce(col("exchange_price_usd") > 0, lit(False))
    tickers_by_date = lake.tickers.read().groupBy("date")
    counts_after = tickers_by_date.agg(
        count("*").alias("rows_after"), count_if(is_invalid).alias("invalid_rows_after")
    )
    is_reprocessed = col("date").isin(
        [day for day in lake.tickers.dates() if day in dates]
    )
    report = counts_before.join(counts_after, "date", "left").fillna(0)
    return report.select(
        "date",
        is_reprocessed.alias("reprocessed"),
        "rows_before",
        "rows_after",
        "invalid_rows_after",
    )


def load_unified(lake: Lake) -> int:
    """Overwrite the unified table, reading only the latest partition of the price and ticker tables."""
    return lake.unified.replace(
        build_unified_snapshot(lake.prices.read_latest(), lake.tickers.read_latest())
    )


def run_silver(
    lake: Lake, dates: DateRange = ALL_DATES, history: str | None = None
) -> dict[str, int]:
    """Rebuild prices and tickers for ``dates``, then the unified table. Return the rows written per table.

    ``history`` is an optional data directory whose record tables are read instead of the bronze layer.
    """
    spark, raw_markets, raw_tickers = lake.spark, None, None
    if history:
        raw_markets = filter_by_poll_dates(market_records(spark, history), dates)
        raw_tickers = filter_by_poll_dates(ticker_records(spark, history), dates)
    prices_result, tickers_result = run_in_parallel(
        spark,
        lambda: load_prices(lake, dates, raw_markets),
        lambda: load_tickers(lake, dates, raw_tickers),
    )
    return {
        "prices": prices_result.rows,
        "tickers": tickers_result.rows,
        "unified": load_unified(lake),
    }


def summarize_silver_partitions(lake: Lake) -> DataFrame:
    """Return row, symbol and trade counts and the latest ingestion time per silver table and date."""
    tables = {
        "prices": lake.prices.read().withColumn(
            "num_trades_24h", lit(None).cast("bigint")
        ),
        "tickers": lake.tickers.read(),
        "unified": lake.unified.read(),
    }
    combined = union_all(
        df.select(
            lit(name).alias("table_name"),
            "date",
            "symbol",
            "num_trades_24h",
            "ingestion_timestamp",
        )
        for name, df in tables.items()
    )
    return combined.groupBy("table_name", "date").agg(
        count("*").alias("row_count"),
        count_distinct("symbol").alias("symbols"),
        try_sum("num_trades_24h").alias("trades"),
        F.max("ingestion_timestamp").alias("last_ingestion"),
    )


def build_unified_history(raw_markets: DataFrame, raw_tickers: DataFrame) -> DataFrame:
    """Build the unified snapshot for every date, using the latest exchange snapshot as of that date."""
    daily_quotes, _ = materialize(
        get_latest_quotes(raw_tickers, "date", "num_trades_24h").withColumnRenamed(
            "date", "ticker_date"
        )
    )
    listing_dates = select_priced_listings(raw_markets, "date").select(
        "date", lit(None).cast("date").alias("ticker_date")
    )
    # There is one row per date, so the unpartitioned window and the broadcast stay small.
    ticker_date_lookup = broadcast(
        listing_dates.union(daily_quotes.select("ticker_date", "ticker_date"))
        .groupBy("date")
        .agg(F.max("ticker_date").alias("ticker_date"))
        .withColumn("ticker_date", F.max("ticker_date").over(Window.orderBy("date")))
    )
    as_of_quotes = daily_quotes.join(ticker_date_lookup, "ticker_date").drop(
        "ticker_date"
    )
    closes = get_daily_closes(raw_markets, "symbol").join(
        ticker_date_lookup, "date", "left"
    )
    unified = skew_join(
        closes,
        as_of_quotes,
        ["symbol", "date"],
        ["coin_id"],
        hot=find_hot_symbols(raw_markets, "date"),
    )
    return unified.withColumn("price_diff_pct", price_diff_pct())


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned listing history into the price table and return the stored rows."""
    lake = Lake.scratch(spark)
    load_prices(lake, raw=market_records(spark, data_dir))
    return lake.prices.read().drop("position")


def silver_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned exchange history into the ticker table and return the stored rows."""
    lake = Lake.scratch(spark)
    load_tickers(lake, raw=ticker_records(spark, data_dir))
    return lake.tickers.read().drop("position")


def silver_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest stored snapshots of both sources and report their price differences."""
    lake = Lake.scratch(spark)
    run_silver(lake, history=data_dir)
    return lake.unified.read().drop(
        "record_id", "position", "ticker_record_id", "ticker_position"
    )


def silver_stage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all three silver tables from the full history and summarize them by date."""
    lake = Lake.scratch(spark)
    run_silver(lake, history=data_dir)
    return summarize_silver_partitions(lake)


def unified_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the unified history with a snapshot as of each past date."""
    lake = Lake.scratch(spark)
    lake.unified_history.replace(
        build_unified_history(
            market_records(spark, data_dir), ticker_records(spark, data_dir)
        )
    )
    return lake.unified_history.read()
