"""Reports on rows dropped or retained by cleaning, and on the impact of late or missing feed data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from coinassay.functions.numbers import finite_or_null, parse_number, percent
from coinassay.functions.times import utc_date
from coinassay.operators.frames import POLL_ORDER
from coinassay.records import (
    LISTING_NUMERIC_FIELDS,
    select_priced_listings,
    select_quotes,
)
from coinassay.session import materialize
from coinassay.sources.inputs import market_records, ticker_records

RECORD_FEEDS = ("markets", "tickers")


def _union_feeds(
    markets: DataFrame, tickers: DataFrame, *columns: Column | str
) -> DataFrame:
    """Union both raw feeds with ``feed``, ``date``, ``price`` (if finite) and an ``imputed`` flag for missing changes."""
    common_columns = [
        "record_id",
        utc_date("ingestion_timestamp").alias("date"),
        *columns,
    ]
    changes = [
        finite_or_null(LISTING_NUMERIC_FIELDS[f"change_{span}"])
        for span in ("1h", "24h", "7d")
    ]
    listings = markets.select(
        lit("markets").alias("feed"),
        finite_or_null("current_price").alias("price"),
        greatest(*map(isnull, changes)).alias("imputed"),
        *common_columns,
    )
    return listings.union(
        tickers.select(
            lit("tickers"), parse_number("last_price"), lit(False), *common_columns
        )
    )


def audit_cleaning(markets: DataFrame, tickers: DataFrame) -> DataFrame:
    """Count raw rows by cleaning outcome per feed and date. Dropped and kept rows sum to ``rows_in``."""
    has_valid_price = col("price") > 0
    return (
        _union_feeds(markets, tickers)
        .groupBy("feed", "date")
        .agg(
            F.count("*").alias("rows_in"),
            count_if(isnull("price")).alias("missing_price"),
            count_if(~has_valid_price).alias("nonpositive_price"),
            count_if(has_valid_price).alias("rows_kept"),
            count_if(has_valid_price & col("imputed")).alias("rows_imputed"),
            (F.count("*") - count_distinct("record_id")).alias("repeated_rows"),
        )
    )


def run_checks(
    df: DataFrame, feed: str, failure_conditions: dict[str, Column]
) -> DataFrame:
    """Count the rows failing each named check in a single pass, reporting duplicates as ``record_unique``.

    A condition that evaluates to null is not a failure. Every check fails on empty input.
    """
    failure_counts = {
        name: count_if(condition) for name, condition in failure_conditions.items()
    }
    failure_counts["record_unique"] = F.count("*") - count_distinct("record_id")
    totals = df.agg(
        F.count("*").alias("rows_checked"),
        *[count.alias(name) for name, count in failure_counts.items()],
    )
    return totals.unpivot(
        "rows_checked", list(failure_counts), "check_name", "rows_failed"
    ).select(
        lit(feed).alias("feed"),
        "check_name",
        "rows_checked",
        "rows_failed",
        ((col("rows_checked") > 0) & (col("rows_failed") == 0)).alias("passed"),
    )


def check_clean_rows(markets: DataFrame, tickers: DataFrame) -> DataFrame:
    """Run the standard data quality checks on the rows with a valid price in both feeds."""
    price = col("exchange_price_usd")
    high = col("high_24h")
    low = col("low_24h")
    listing_failure_conditions = {
        "symbol_present": isnull("symbol"),
        "cap_positive": isnull("market_cap") | (col("market_cap") <= 0),
        "volume_present": isnull("total_volume"),
    }
    quote_failure_conditions = {
        "range_present": high.isNull() | low.isNull(),
        "low_positive": low <= 0,
        "price_in_range": (price < low) | (price > high),
    }
    listings = select_priced_listings(markets, "symbol", "market_cap", "total_volume")
    return run_checks(listings, "markets", listing_failure_conditions).union(
        run_checks(
            select_quotes(tickers, "high_24h", "low_24h"),
            "tickers",
            quote_failure_conditions,
        )
    )


def compute_feed_freshness(markets: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the served snapshot date and its staleness per feed and day, including days without records."""
    is_late = (utc_date("landed_at") > utc_date("ingestion_timestamp")).alias("late")
    has_valid_price = (col("price") > 0).alias("priced")
    records = _union_feeds(markets, tickers, is_late).select(
        "feed", "date", "record_id", "late", has_valid_price
    )
    counts, _ = materialize(
        records.distinct()
        .groupBy("feed", "date")
        .agg(
            F.count("*").alias("records"),
            count_if("priced").alias("priced_records"),
            count_if("late").alias("late_records"),
        )
    )
    # There are only two rows per date from here on, so the window partitions stay small.
    date_spine = (
        counts.agg(F.min("date").alias("first"), F.max("date").alias("last"))
        .select(
            "first",
            explode(sequence(lit(0), datediff("last", "first"))).alias("offset"),
        )
        .select(
            explode(lit(list(RECORD_FEEDS))).alias("feed"),
            date_add("first", "offset").alias("date"),
        )
    )
    served_date = F.max(when(col("priced_records") > 0, col("date"))).over(
        Window.partitionBy("feed").orderBy("date")
    )
    return (
        date_spine.join(counts, ["feed", "date"], "left")
        .fillna(0)
        .withColumn("served_date", served_date)
        .withColumn("days_stale", datediff("date", "served_date"))
        .withColumn("is_fresh", col("days_stale").eqNullSafe(0))
    )


def compute_landing_delays(markets: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the record count and cumulative percentage per feed and landing delay in days."""
    days_late = datediff(utc_date("landed_at"), utc_date("ingestion_timestamp")).alias(
        "days_late"
    )
    counts = (
        _union_feeds(markets, tickers, days_late)
        .groupBy("feed", "days_late")
        .agg(
            count_distinct("record_id").alias("records"),
            count_distinct("date").alias("dates"),
        )
    )
    feed_window = Window.partitionBy("feed")
    cumulative_count = F.sum("records").over(feed_window.orderBy("days_late"))
    return counts.withColumn(
        "landed_by_then_pct",
        percent(cumulative_count, F.sum("records").over(feed_window)),
    )


def compute_restatements(markets: DataFrame) -> DataFrame:
    """Compare each date's market summary from records landed by end of day with the summary from all records."""
    close = struct("record_id", "market_cap", "change_24h")
    sort_key = struct(*POLL_ORDER)
    is_on_time = utc_date("landed_at") <= col("date")
    closes = (
        select_priced_listings(markets, "date", "landed_at", "market_cap", "change_24h")
        .groupBy("coin_id", "date")
        .agg(
            max_by(close, when(is_on_time, sort_key)).alias("first"),
            max_by(close, sort_key).alias("final"),
        )
    )

    def build_aggregates(version: str) -> list[Column]:
        coin_count = F.count(version)
        gainer_count = count_if(col(f"{version}.change_24h") > 0)
        return [
            coin_count.alias(f"{version}_coins"),
            F.sum(f"{version}.market_cap").alias(f"{version}_market_cap_usd"),
            percent(gainer_count, coin_count).alias(f"{version}_pct_coins_up"),
        ]

    replaced_count = count_if(col("first.record_id") != col("final.record_id")).alias(
        "closes_replaced"
    )
    return closes.groupBy("date").agg(
        *build_aggregates("first"), *build_aggregates("final"), replaced_count
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw rows were dropped for an invalid price, kept, imputed or duplicated per feed and day."""
    return audit_cleaning(
        market_records(spark, data_dir), ticker_records(spark, data_dir)
    )


def silver_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality failures among rows with a valid price, returning one row per check."""
    return check_clean_rows(
        market_records(spark, data_dir), ticker_records(spark, data_dir)
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts, late arrivals and the age of the served snapshot per feed and calendar day."""
    return compute_feed_freshness(
        market_records(spark, data_dir), ticker_records(spark, data_dir)
    )


def sentiment_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving records changed each day's market summary from its end-of-day version."""
    return compute_restatements(market_records(spark, data_dir))


def landing_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay in days from poll to landing, which shows how long a date partition may still change."""
    return compute_landing_delays(
        market_records(spark, data_dir), ticker_records(spark, data_dir)
    )
