"""Gold layer: top coins, market sentiment and the volatility ranking."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, isnull, lit, unix_micros

from coinassay.functions.market import build_change_aggregates, volatility_pct
from coinassay.functions.times import as_utc, utc_date
from coinassay.operators.frames import filter_latest_date
from coinassay.operators.ranking import with_rank_stats, with_top_rank
from coinassay.plans.silver import (
    clean_prices,
    get_latest_prices,
    build_unified_from_raw,
)
from coinassay.session import run_in_parallel
from coinassay.sources.inputs import market_records, ticker_records
from coinassay.storage.lake import Lake
from coinassay.storage.tables import DatePartitionedTable

TOP_COINS_LIMIT = 20
TOTAL_COLUMNS = {
    "total_market_cap_usd": "market_cap_usd",
    "total_volume_24h_usd": "volume_24h_usd",
}


def top_coins(
    coins_df: DataFrame, limit: int = TOP_COINS_LIMIT, dense: bool = False
) -> DataFrame:
    """Return the coins ranked up to ``limit`` by market cap. Ties at the cutoff can yield more than ``limit`` rows."""
    return with_top_rank(coins_df, "market_cap_usd", limit, dense=dense)


def sentiment_aggregates() -> list[Column]:
    """Build sentiment aggregates for input with one row per coin. Totals are exact decimals, as they can overflow 64 bits."""
    return [
        count("*").alias("total_coins_tracked"),
        *[
            F.sum(col(source_col).cast("decimal(28, 0)")).alias(total_col)
            for total_col, source_col in TOTAL_COLUMNS.items()
        ],
        *build_change_aggregates("price_change_24h_pct"),
    ]


def cast_totals_to_long(sentiment_df: DataFrame) -> DataFrame:
    """Cast totals for consumers that need 64-bit integers. Overflows become null; the stored values are unaffected."""
    return sentiment_df.withColumns(
        {total_col: col(total_col).try_cast("bigint") for total_col in TOTAL_COLUMNS}
    )


def market_sentiment(coins_df: DataFrame, run_time: datetime) -> DataFrame:
    """Aggregate a snapshot into a single sentiment row, timestamped with ``run_time``."""
    snapshot_ts = lit(as_utc(run_time))
    return coins_df.agg(*sentiment_aggregates()).withColumns(
        {
            "snapshot_timestamp": snapshot_ts,
            "date": utc_date(snapshot_ts),
            "snapshot_id": unix_micros(snapshot_ts),
        }
    )


def volatility_ranking(unified_df: DataFrame) -> DataFrame:
    """Rank coins with a 24-hour price range by volatility. The rank is stored because files do not preserve row order."""
    with_range_df = unified_df.filter(isnotnull("high_24h") & isnotnull("low_24h"))
    volatility_df = with_range_df.withColumn("volatility_pct", volatility_pct())
    rank = (col("ahead") + 1).cast("int").alias("rank")
    ranked_df = with_rank_stats(volatility_df, "volatility_pct", ["coin_id"]).select(
        rank, *volatility_df.columns
    )
    return ranked_df.unionByName(
        volatility_df.filter(isnull("volatility_pct")), allowMissingColumns=True
    )


def read_latest_sentiment(table: DatePartitionedTable) -> DataFrame:
    """Return the latest row of a sentiment table, reading only its latest date partition."""
    return table.read_latest().orderBy(desc("snapshot_timestamp")).limit(1)


def run_gold(lake: Lake, run_time: datetime) -> dict[str, int]:
    """Publish all three gold tables from one version of the unified table and return the row counts written.

    The rankings are fully overwritten. The sentiment table gets one row per ``run_time``.
    """
    unified_df = lake.unified.read()
    row_counts = run_in_parallel(
        lake.spark,
        lambda: lake.top_coins.replace(top_coins(unified_df)),
        lambda: lake.market_sentiment.replace(
            market_sentiment(unified_df, run_time)
        ).rows,
        lambda: lake.volatility_ranking.replace(volatility_ranking(unified_df)),
    )
    return dict(
        zip(("top_coins", "market_sentiment", "volatility_ranking"), row_counts)
    )


def read_published_coins(lake: Lake) -> DataFrame:
    """Return every coin in either stored ranking, with both ranks and the latest percentage of coins up over 24 hours."""
    coin_columns = ["coin_id", "symbol", "price_usd"]
    top_coins_df = lake.top_coins.read().select(
        *coin_columns, col("rank").alias("cap_rank")
    )
    volatility_df = lake.volatility_ranking.read().select(
        *coin_columns, col("rank").alias("volatility_rank"), "volatility_pct"
    )
    pct_coins_up = (
        read_latest_sentiment(lake.market_sentiment).select("pct_coins_up_24h").scalar()
    )
    return (
        top_coins_df.unionByName(volatility_df, allowMissingColumns=True)
        .groupBy(*coin_columns)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("cap_rank", "volatility_rank", "volatility_pct")
            ]
        )
        .withColumn("pct_coins_up_24h", pct_coins_up)
    )


def build_unified_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake containing only the unified snapshot built from the history in ``data_dir``."""
    lake = Lake.scratch(spark)
    lake.unified.replace(
        build_unified_from_raw(
            market_records(spark, data_dir), ticker_records(spark, data_dir)
        )
    )
    return lake


def get_latest_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unified snapshot without its exchange columns, avoiding a scan of the exchange history."""
    return get_latest_prices(
        filter_latest_date(clean_prices(market_records(spark, data_dir)))
    )


def gold_top_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 20 coins by market cap, including ties, and return the stored rows."""
    lake = build_unified_lake(spark, data_dir)
    lake.top_coins.replace(top_coins(lake.unified.read()))
    return lake.top_coins.read()


def gold_market_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row with total market cap, volume, mean price change, percentage of gainers and top movers."""
    lake = Lake.scratch(spark)
    lake.market_sentiment.replace(
        market_sentiment(get_latest_coins(spark, data_dir), datetime.now(UTC))
    )
    return cast_totals_to_long(read_latest_sentiment(lake.market_sentiment)).drop(
        "date", "snapshot_id"
    )


def gold_volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every exchange-traded coin ranked by its 24-hour price range, and return the stored rows."""
    lake = build_unified_lake(spark, data_dir)
    lake.volatility_ranking.replace(volatility_ranking(lake.unified.read()))
    return lake.volatility_ranking.read()
