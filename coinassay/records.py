"""Shared views over the raw record history.

* A *listing* is one poll of one coin. It is *priced* if its price is finite and positive.
* A *close* is a coin's latest priced listing on a UTC date.
* A *quote* is one poll of one trading pair with a finite, positive price, keyed by its coin symbol.

All views take DataFrames with the columns of ``market_records`` or ``ticker_records``, so they also work
on the lake's raw tables.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    lag,
    lead,
    ln,
    unix_date,
    upper,
    when,
)

from coinassay.functions.market import to_coin_symbol
from coinassay.functions.numbers import (
    finite_or_null,
    is_positive,
    parse_number,
    parse_double,
)
from coinassay.functions.times import (
    ALL_DATES,
    DateRange,
    get_max_date,
    utc_date,
    utc_hour,
)
from coinassay.operators.frames import POLL_ORDER, get_latest_values
from coinassay.operators.skew import HotKeys, detect_hot_keys
from coinassay.operators.timeline import Timeline

# Numeric listing fields, as output name -> source column. NaN and infinite values are read as null.
LISTING_NUMERIC_FIELDS = {
    "market_cap": "market_cap",
    "total_volume": "total_volume",
    "change_1h": "price_change_percentage_1h_in_currency",
    "change_24h": "price_change_percentage_24h",
    "change_7d": "price_change_percentage_7d_in_currency",
    "circulating_supply": "circulating_supply",
    "all_time_high_usd": "ath",
}

# Additional numeric quote fields, as output name -> source column. The feed sends them as strings.
QUOTE_NUMERIC_FIELDS = {
    "exchange_volume_24h": "volume",
    "exchange_change_24h_pct": "price_change_percent",
    "high_24h": "high_price",
    "low_24h": "low_price",
}

PERIODS = {"date": utc_date, "hour_start": utc_hour}

# How far back from the latest poll to search for a quote before falling back to a full scan.
QUOTE_LOOKBACK = timedelta(days=2)


def _resolve_column(name: str) -> Column:
    if name in PERIODS:
        return PERIODS[name]("ingestion_timestamp").alias(name)
    if name in LISTING_NUMERIC_FIELDS:
        return finite_or_null(LISTING_NUMERIC_FIELDS[name]).alias(name)
    if name in QUOTE_NUMERIC_FIELDS:
        return parse_number(QUOTE_NUMERIC_FIELDS[name]).alias(name)
    if name == "symbol":
        return upper("symbol").alias(name)
    if name == "pair":
        return col("symbol").alias(name)
    if name == "num_trades_24h":
        return col("trade_count").alias(name)
    return col(name)


def select_priced_listings(market_records: DataFrame, *columns: str) -> DataFrame:
    """Select ``coin_id``, ``price_usd``, the poll order and ``columns`` from priced listings, keeping duplicates.

    Each of ``columns`` is a period (``date``, ``hour_start``), a key of ``LISTING_NUMERIC_FIELDS``, the
    upper-cased ``symbol``, or an input column to pass through.
    """
    return market_records.filter(is_positive("current_price")).select(
        col("id").alias("coin_id"),
        col("current_price").alias("price_usd"),
        *POLL_ORDER,
        *map(_resolve_column, columns),
    )


def select_quotes(ticker_records: DataFrame, *columns: str) -> DataFrame:
    """Select ``symbol``, ``exchange_price_usd``, the poll order and ``columns`` from quotes, keeping duplicates.

    Each of ``columns`` is a period, a key of ``QUOTE_NUMERIC_FIELDS``, ``num_trades_24h``, ``pair`` (the raw
    exchange symbol), or an input column to pass through.
    """
    # The generator blocks predicate pushdown, which would reparse the string for every filter on the price.
    price = explode(array(parse_double("last_price"))).alias("exchange_price_usd")
    priced_records = ticker_records.select("*", price).filter(
        is_positive("exchange_price_usd")
    )
    symbol = to_coin_symbol("symbol").alias("symbol")
    return priced_records.select(
        symbol, "exchange_price_usd", *POLL_ORDER, *map(_resolve_column, columns)
    )


def filter_by_poll_dates(records: DataFrame, dates: DateRange) -> DataFrame:
    """Filter records to ``dates`` with a predicate that lets the scan skip row groups outside the range."""
    return records.filter(dates.covers("ingestion_timestamp"))


def filter_latest_listing_date(market_records: DataFrame) -> DataFrame:
    """Filter records to the latest date that has a priced listing."""
    latest_date = get_max_date(select_priced_listings(market_records))
    return (
        filter_by_poll_dates(market_records, DateRange(latest_date, latest_date))
        if latest_date
        else market_records.limit(0)
    )


def filter_latest_quote_date(ticker_records: DataFrame) -> DataFrame:
    """Filter records to the latest date with a quote. Older prices are parsed only if the lookback finds none."""
    latest_poll_date = get_max_date(ticker_records)
    for dates in (
        (DateRange(first=latest_poll_date - QUOTE_LOOKBACK), ALL_DATES)
        if latest_poll_date
        else ()
    ):
        if latest_quote_date := get_max_date(
            select_quotes(filter_by_poll_dates(ticker_records, dates))
        ):
            return filter_by_poll_dates(
                ticker_records, DateRange(latest_quote_date, latest_quote_date)
            )
    return ticker_records.limit(0)


def select_quote_keys(ticker_records: DataFrame) -> DataFrame:
    """Select the ``symbol`` and poll time of every row, priced or not, without parsing any numeric fields."""
    return ticker_records.select(
        to_coin_symbol("symbol").alias("symbol"), "ingestion_timestamp"
    )


def build_quote_timeline(ticker_records: DataFrame) -> Timeline:
    """Build a timeline of each symbol's quotes in poll order."""
    return Timeline.of(
        select_quotes(ticker_records),
        ["symbol"],
        outline=select_quote_keys(ticker_records),
    )


def find_hot_symbols(market_records: DataFrame, *periods: str) -> HotKeys:
    """Find symbols with enough listings to skew a join, either overall or per period."""
    return detect_hot_keys(
        select_priced_listings(market_records, "symbol", *periods), ["symbol", *periods]
    )


def get_daily_closes(market_records: DataFrame, *columns: str) -> DataFrame:
    """Return one close per coin and date, so per-coin window partitions are bounded by the number of days."""
    return get_latest_values(
        select_priced_listings(market_records, "date", *columns), ["coin_id", "date"]
    )


def get_latest_quotes(
    ticker_records: DataFrame, period: str, *columns: str
) -> DataFrame:
    """Return each symbol's latest quote per ``date`` or ``hour_start``, parsing extra fields after deduplication."""
    raw_quotes = select_quotes(
        ticker_records,
        period,
        *[QUOTE_NUMERIC_FIELDS.get(name, name) for name in columns],
    )
    typed_columns = [
        _resolve_column(name) if name in QUOTE_NUMERIC_FIELDS else name
        for name in columns
    ]
    return get_latest_values(raw_quotes, ["symbol", period]).select(
        "symbol", period, "exchange_price_usd", *typed_columns
    )


def daily_window(key: str = "coin_id") -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by date, with range frames measured in calendar days."""
    return Window.partitionBy(key).orderBy(unix_date("date"))


def with_log_return(closes: DataFrame) -> DataFrame:
    """Add the day-over-day ``log_return``, which is null if the coin has no close on the previous calendar day."""
    is_consecutive_day = datediff("date", lag("date").over(daily_window())) == 1
    log_return = ln(col("price_usd") / lag("price_usd").over(daily_window()))
    return closes.withColumn("log_return", when(is_consecutive_day, log_return))


def get_next_dates(df: DataFrame) -> DataFrame:
    """Map each distinct ``date`` to the ``next_date`` present in the data. The result is small enough to broadcast."""
    return (
        df.select("date")
        .distinct()
        .withColumn("next_date", lead("date").over(Window.orderBy("date")))
    )
