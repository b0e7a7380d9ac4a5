"""Live tables built from the coin listings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from coinassay.functions.numbers import zero_if_null, percent, truncate_to_long
from coinassay.operators.frames import (
    get_latest_per_key,
    get_latest_values,
    filter_latest_date,
)
from coinassay.plans.gold import top_coins
from coinassay.records import select_priced_listings
from coinassay.storage.schemas import CHANGE_SUMMARY_FIELDS
from coinassay.storage.tables import DatePartitionedTable, SnapshotTable
from coinassay.streaming.live import (
    LISTING_INPUT_COLUMNS,
    LiveTable,
    LiveAggregateTable,
)
from coinassay.streaming.logs import BucketSet, RecordLog, cell
from coinassay.streaming.replay import replay_and_read

_COIN_FIELDS = "coin_id string, symbol string, price_usd double, market_cap_usd bigint"


class LivePrices(LiveTable):
    """Cleaned prices, deduplicated by record ID no matter how late a duplicate arrives."""

    inputs = {
        "market_records": (
            *LISTING_INPUT_COLUMNS,
            "market_cap",
            "total_volume",
            "price_change_percentage_24h",
        )
    }

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        metric_fields = "volume_24h_usd bigint, price_change_24h_pct double, ingestion_timestamp timestamp, date date"
        self.table = RecordLog(
            spark, f"{root}/table", f"record_id bigint, {_COIN_FIELDS}, {metric_fields}"
        )

    def prepare(self, markets: DataFrame) -> DataFrame:
        return select_priced_listings(
            markets, "symbol", "market_cap", "total_volume", "change_24h", "date"
        ).select(
            "record_id",
            "coin_id",
            "symbol",
            "price_usd",
            truncate_to_long("market_cap").alias("market_cap_usd"),
            truncate_to_long("total_volume").alias("volume_24h_usd"),
            zero_if_null("change_24h").alias("price_change_24h_pct"),
            "ingestion_timestamp",
            "date",
            cell("coin_id").alias("cell"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append_unseen(batch_df, batch_id, BucketSet.of(batch_df))


class LiveTopCoins(LiveTable):
    """The top coins for the latest date. State holds only each coin's latest poll on that date."""

    inputs = {"market_records": (*LISTING_INPUT_COLUMNS, "market_cap")}

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.coins = SnapshotTable(
            spark,
            f"{root}/coins",
            f"{_COIN_FIELDS}, ingestion_timestamp timestamp, record_id bigint",
        )
        self.table = SnapshotTable(
            spark,
            f"{root}/table",
            f"rank int, {_COIN_FIELDS}, ingestion_timestamp timestamp",
        )

    def prepare(self, markets: DataFrame) -> DataFrame:
        listings = select_priced_listings(markets, "symbol", "market_cap")
        return listings.withColumn(
            "market_cap_usd", truncate_to_long("market_cap")
        ).select(*self.coins.schema.names)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.coins.replace(
            get_latest_per_key(
                filter_latest_date(self.coins.read().unionByName(batch_df)), ["coin_id"]
            )
        )
        self.table.replace(top_coins(self.coins.read()))


class LiveHourlySentiment(LiveAggregateTable):
    """An hourly market summary based on each coin's latest poll in the hour.

    A late poll can invalidate a min or max, so the buckets affected by a batch are recomputed with the batch ID
    as ``revision``. The table is then rolled up from the bucket aggregates; the number of buckets per date is fixed.
    """

    inputs = {
        "market_records": (
            *LISTING_INPUT_COLUMNS,
            "total_volume",
            "price_change_percentage_24h",
        )
    }
    log_schema = """
        coin_id string, hour_start timestamp, ingestion_timestamp timestamp, record_id bigint,
        total_volume double, change_24h double, date date"""
    partial_schema = """
        cell bigint, revision bigint, hour_start timestamp, coins bigint, risers bigint, volume double,
        change double, best double, worst double"""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = f"hour_start timestamp, coins bigint, total_volume_usd double, {CHANGE_SUMMARY_FIELDS}, date date"
        self.table = DatePartitionedTable(spark, f"{root}/table", schema)

    def prepare(self, markets: DataFrame) -> DataFrame:
        listings = select_priced_listings(
            markets, "hour_start", "total_volume", "change_24h", "date"
        )
        return listings.drop("price_usd").withColumn("cell", cell("coin_id"))

    def summarise(
        self, new_records: DataFrame, buckets: BucketSet, batch_id: int
    ) -> DataFrame:
        group_keys = ["cell", "hour_start", "date"]
        change = zero_if_null("change_24h")
        return (
            get_latest_values(
                self.log.read_cells(buckets).drop("batch_id"), ["coin_id", *group_keys]
            )
            .groupBy(*group_keys)
            .agg(
                lit(batch_id).alias("revision"),
                count("*").alias("coins"),
                count_if(change > 0).alias("risers"),
                F.sum("total_volume").alias("volume"),
                F.sum(change).alias("change"),
                F.max(change).alias("best"),
                F.min(change).alias("worst"),
            )
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        return get_latest_per_key(partials, ["cell"], ["revision"])

    def publish(self, buckets: BucketSet) -> None:
        by_hour = self.partials.read(buckets.dates).groupBy("hour_start", "date")
        coin_count = F.sum("coins")
        summaries = by_hour.agg(
            coin_count.alias("coins"),
            F.sum("volume").alias("total_volume_usd"),
            (F.sum("change") / coin_count).alias("avg_change_24h_pct"),
            percent(F.sum("risers"), coin_count).alias("pct_coins_up_24h"),
            F.max("best").alias("best_performer_24h_pct"),
            F.min("worst").alias("worst_performer_24h_pct"),
        )
        self.table.replace(summaries)

    def read(self) -> DataFrame:
        return self.table.read().drop("date")


def stream_silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the listing history and return the cleaned, deduplicated prices."""
    return replay_and_read(spark, data_dir, LivePrices)


def stream_top_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the listing history, refreshing the top 20 after each batch, and return the final ranking."""
    return replay_and_read(spark, data_dir, LiveTopCoins)


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the listing history and return hourly market summaries, updated for late-arriving polls."""
    return replay_and_read(spark, data_dir, LiveHourlySentiment)
