"""Streaming price reconciliation between the market and ticker feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, zeroifnull

from coinassay.operators.skew import skew_join
from coinassay.records import select_priced_listings, select_quotes
from coinassay.streaming.live import (
    LISTING_INPUT_COLUMNS,
    QUOTE_INPUT_COLUMNS,
    LiveAggregateTable,
)
from coinassay.streaming.logs import BucketSet, cell
from coinassay.streaming.replay import replay_and_read


class LiveDiscrepancy(LiveAggregateTable):
    """Hourly mean listing and exchange prices per coin. The feeds share one log, so either may arrive first."""

    inputs = {
        "market_records": LISTING_INPUT_COLUMNS,
        "ticker_records": QUOTE_INPUT_COLUMNS,
    }
    # Exchange rows have a null coin_id. record_id is only unique within a feed.
    log_schema = """
        is_quote boolean, record_id bigint, coin_id string, symbol string, hour_start timestamp, price double,
        date date"""
    identity = ("is_quote", "record_id")
    partial_schema = "coin_id string, symbol string, hour_start timestamp, price_sum double, polls bigint"

    def prepare(self, markets: DataFrame, tickers: DataFrame) -> DataFrame:
        listings = select_priced_listings(
            markets, "symbol", "hour_start", "date"
        ).withColumnRenamed("price_usd", "price")
        quotes = select_quotes(tickers, "hour_start", "date").withColumnRenamed(
            "exchange_price_usd", "price"
        )
        combined = listings.unionByName(quotes, allowMissingColumns=True)
        bucketed = combined.withColumns(
            {"is_quote": isnull("coin_id"), "cell": cell("symbol")}
        )
        return bucketed.filter(isnotnull("symbol")).drop("ingestion_timestamp")

    def summarise(
        self, new_records: DataFrame, buckets: BucketSet, batch_id: int
    ) -> DataFrame:
        return self.merge(
            new_records.withColumns({"price_sum": col("price"), "polls": lit(1)})
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("price_sum", "polls")]
        return partials.groupBy("date", "coin_id", "symbol", "hour_start").agg(
            *sum_exprs
        )

    def read(self) -> DataFrame:
        totals = self.partials.read()
        join_keys = ["symbol", "hour_start"]
        mean_price = col("price_sum") / col("polls")
        listings = totals.filter(isnotnull("coin_id")).select(
            "coin_id", *join_keys, mean_price.alias("price_usd")
        )
        quotes = totals.filter(isnull("coin_id")).select(
            *join_keys, "polls", mean_price.alias("exchange_price_usd")
        )
        return skew_join(listings, quotes, join_keys, ["coin_id"]).select(
            *listings.columns,
            zeroifnull("polls").alias("quotes"),
            "exchange_price_usd",
            (col("exchange_price_usd") / col("price_usd")).alias("price_ratio"),
        )


def stream_source_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history of both feeds and return a comparison of their hourly mean prices."""
    return replay_and_read(spark, data_dir, LiveDiscrepancy)
