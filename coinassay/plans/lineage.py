"""Row-level lineage for the gold tables, based on the record ID and position that every layer preserves."""

from __future__ import annotations

from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coinassay.operators.frames import union_all
from coinassay.operators.skew import skew_join
from coinassay.plans.daily import run_daily
from coinassay.plans.validation import ValidationError
from coinassay.storage.lake import Lake

# Prefix of each feed's date, record_id and position columns in the unified table.
_FEED_COLUMN_PREFIXES = {"markets": "", "tickers": "ticker_"}


def trace_published_rows(lake: Lake) -> DataFrame:
    """Return the source record for each gold table, coin and feed. ``position`` is 1-based.

    The gold stage must have run on the current unified table. Reads one date partition per bronze table.
    """
    unified = lake.unified.read()
    rankings = {
        "top_coins": lake.top_coins.read(),
        "volatility_ranking": lake.volatility_ranking.read(),
    }
    dates = unified.agg(
        *[
            F.max(f"{prefix}date").alias(feed)
            for feed, prefix in _FEED_COLUMN_PREFIXES.items()
        ]
    ).first()

    def trace_feed(feed: str, tables: dict[str, DataFrame]) -> DataFrame:
        join_keys = ["record_id", "position"]
        published = union_all(
            df.select(lit(name).alias("table_name"), "coin_id")
            for name, df in tables.items()
        )
        source_keys = unified.select(
            "coin_id",
            *[
                col(_FEED_COLUMN_PREFIXES[feed] + name).alias(name)
                for name in join_keys
            ],
        ).dropna()
        records = skew_join(
            source_keys,
            lake.bronze[feed].read({dates[feed]}),
            join_keys,
            ["coin_id"],
            "inner",
        )
        return published.join(records, "coin_id").select(
            "table_name",
            "coin_id",
            lit(feed).alias("feed"),
            "payload_id",
            col("ingestion_timestamp").alias("run_at"),
            "page",
            (col("position") + 1).alias("position"),
            col("symbol").alias("raw_symbol"),
        )

    # The market summary includes every coin in the unified table and uses no exchange data.
    return trace_feed("markets", rankings | {"market_sentiment": unified}).union(
        trace_feed("tickers", rankings)
    )


def gold_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on all landed payloads, then trace each gold row back to its source records."""
    lake = Lake.scratch(spark)
    with suppress(ValidationError):
        run_daily(lake, data_dir, datetime.now(UTC))
    return trace_published_rows(lake)
