"""Currency conversion for listings, using exchange rates implied by the market summary's per-currency totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_from_unix_date,
    explode,
    explode_outer,
    greatest,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_element_at,
    unix_date,
)

from coinassay.functions.numbers import parse_number, positive_or_null
from coinassay.functions.times import utc_date
from coinassay.operators.frames import get_latest_per_key, get_latest_values
from coinassay.operators.skew import detect_hot_keys, skew_join
from coinassay.records import select_priced_listings
from coinassay.session import materialize
from coinassay.sources.feeds import GLOBAL
from coinassay.sources.inputs import market_records
from coinassay.sources.payloads import read_payloads, with_parsed_body


def compute_implied_rates(summaries: DataFrame) -> DataFrame:
    """Compute the ``rate`` per USD for each ``currency`` and ``rate_at``, keeping the latest payload per run."""
    totals = col("document.data.total_market_cap")
    amounts = (
        with_parsed_body(
            summaries, "struct<data: struct<total_market_cap: map<string, string>>>"
        )
        .select(
            "payload_id",
            "run_at",
            totals["usd"].alias("usd"),
            explode_outer(totals).alias("currency", "total"),
        )
        .withColumn(
            "rate",
            positive_or_null(parse_number("total"))
            / positive_or_null(parse_number("usd")),
        )
    )
    rates = amounts.select(
        "currency", col("run_at").alias("rate_at"), "payload_id", "rate"
    ).dropna()
    return get_latest_values(rates, ["currency", "rate_at"], ["payload_id"])


def _group_rates_by_date(rates: DataFrame, listings: DataFrame) -> DataFrame:
    """Collect a time-ordered array of the ``rates`` in effect per currency and date in the listings' date range."""
    min_day, max_day = listings.agg(
        F.min(unix_date("date")), F.max(unix_date("date"))
    ).first()
    # Add a null-rate period per currency to cover the time before its first reported rate.
    periods = rates.unionByName(
        rates.select("currency").distinct(), allowMissingColumns=True
    )
    start_day = unix_date(utc_date("rate_at"))
    end_day = lead(start_day).over(Window.partitionBy("currency").orderBy("rate_at"))
    return (
        periods.withColumns(
            {
                "first": greatest(start_day, lit(min_day or 0)),
                "last": least(end_day, lit(max_day or 0)),
            }
        )
        .filter(col("first") <= col("last"))
        .withColumn("day", explode(sequence("first", "last")))
        .groupBy(date_from_unix_date("day").alias("date"), "currency")
        .agg(sort_array(collect_list(struct("rate_at", "rate"))).alias("rates"))
    )


def convert_closes_to_currencies(markets: DataFrame, summaries: DataFrame) -> DataFrame:
    """Convert daily closes to each reported currency at the rate as of poll time, however stale; null if none."""
    listings = select_priced_listings(markets, "date", "market_cap", "total_volume")
    daily_rates, stats = materialize(
        _group_rates_by_date(materialize(compute_implied_rates(summaries))[0], listings)
    )
    closes = get_latest_per_key(listings, ["coin_id", "date"])
    hot_keys = detect_hot_keys(listings, ["date"])
    rates_as_of_poll = F.filter(
        "rates", lambda rate: rate["rate_at"] <= col("ingestion_timestamp")
    )
    amount_cols = {
        "price": "price_usd",
        "market_cap": "market_cap",
        "volume_24h": "total_volume",
    }
    return (
        skew_join(
            closes,
            daily_rates,
            ["date"],
            ["coin_id"],
            "inner",
            hot=hot_keys,
            table_rows=stats["rows"],
        )
        .withColumn("latest", try_element_at(rates_as_of_poll, lit(-1)))
        .select(
            "coin_id",
            "date",
            "currency",
            "latest.rate",
            "latest.rate_at",
            *[
                (col(usd_col) * col("latest.rate")).alias(name)
                for name, usd_col in amount_cols.items()
            ],
        )
    )


def listing_in_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's daily price, market cap and volume in every currency in the market summary."""
    return convert_closes_to_currencies(
        market_records(spark, data_dir), read_payloads(spark, data_dir, GLOBAL)
    )
