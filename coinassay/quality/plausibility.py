"""Plausibility checks on values that look valid: reconciliation mismatches and frozen prices."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, when

from coinassay.functions.market import pct_change
from coinassay.functions.numbers import percent
from coinassay.functions.times import MICROS_PER_DAY, to_micros, micros_between
from coinassay.operators.frames import get_latest_per_key
from coinassay.plans.bronze import get_daily_summaries
from coinassay.records import (
    daily_window,
    get_daily_closes,
    select_priced_listings,
    build_quote_timeline,
)
from coinassay.sources.feeds import GLOBAL
from coinassay.sources.inputs import market_records, ticker_records
from coinassay.sources.payloads import read_payloads


def reconcile_totals(markets: DataFrame, summaries: DataFrame) -> DataFrame:
    """Reconcile the total market cap and volume of each date's closes with the reported global totals.

    ``summaries`` must have one row per date, as in the bronze market summary table.
    """
    tracked_totals = (
        get_daily_closes(markets, "market_cap", "total_volume")
        .groupBy("date")
        .agg(
            F.sum("market_cap").alias("tracked_cap_usd"),
            F.sum("total_volume").alias("tracked_volume_usd"),
        )
    )
    reported_totals = summaries.select(
        col("ingestion_date").alias("date"),
        col("total_market_cap_usd").alias("global_cap_usd"),
        col("total_volume_usd").alias("global_volume_usd"),
    )
    return tracked_totals.join(reported_totals, "date", "full").withColumns(
        {
            "cap_coverage_pct": percent("tracked_cap_usd", "global_cap_usd"),
            "volume_coverage_pct": percent("tracked_volume_usd", "global_volume_usd"),
        }
    )


def find_frozen_prices(
    tickers: DataFrame, min_duration: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Find runs of consecutive quotes whose price is unchanged for at least ``min_duration``."""
    runs = build_quote_timeline(tickers).equal_runs(
        ["exchange_price_usd"], min_duration
    )
    return runs.select(
        "symbol",
        col("first_at").alias("frozen_from"),
        col("last_at").alias("frozen_to"),
        col("exchange_price_usd").alias("price"),
        col("length").alias("quotes"),
        col("is_last").alias("ongoing"),
    )


def audit_price_changes(
    markets: DataFrame,
    tolerance_pct: float = 1.0,
    time_tolerance: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Compare reported 24-hour changes with those computed from closes about a day apart, aggregated by date.

    Cleaning imputes missing changes as 0. ``imputed_risers`` counts the imputed coins whose price actually rose.
    """
    closes = get_latest_per_key(
        select_priced_listings(markets, "date", "change_24h"), ["coin_id", "date"]
    )
    previous = {
        name: lag(name).over(daily_window())
        for name in ("date", "ingestion_timestamp", "price_usd")
    }
    deviation_micros = F.abs(
        micros_between(previous["ingestion_timestamp"], "ingestion_timestamp")
        - MICROS_PER_DAY
    )
    is_comparable = (datediff("date", previous["date"]) == 1) & (
        deviation_micros <= to_micros(time_tolerance)
    )
    reported = col("change_24h")
    observed = col("observed")
    return (
        closes.withColumn(
            "observed",
            when(is_comparable, pct_change(previous["price_usd"], "price_usd")),
        )
        .filter(observed.isNotNull())
        .groupBy("date")
        .agg(
            count(reported).alias("coins_compared"),
            count_if(F.abs(reported - observed) > tolerance_pct).alias(
                "coins_disagreeing"
            ),
            count_if((reported > 0) != (observed > 0)).alias("wrong_direction"),
            count_if(reported.isNull()).alias("coins_imputed"),
            count_if(reported.isNull() & (observed > 0)).alias("imputed_risers"),
        )
    )


def reported_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the reported 24-hour change, which all sentiment metrics depend on, against the polled prices."""
    return audit_price_changes(market_records(spark, data_dir))


def global_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tracked coins' share of the reported global market cap and volume."""
    summaries = get_daily_summaries(read_payloads(spark, data_dir, GLOBAL))
    return reconcile_totals(market_records(spark, data_dir), summaries)


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods of two days or more in which a pair's price was unchanged, suggesting an inactive market."""
    return find_frozen_prices(ticker_records(spark, data_dir))
