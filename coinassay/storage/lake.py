"""Table definitions for the data lake."""

from __future__ import annotations

from pyspark.sql import SparkSession

from coinassay.session import new_scratch_path
from coinassay.sources.feeds import FEEDS
from coinassay.storage import schemas
from coinassay.storage.tables import DatePartitionedTable, SnapshotTable


class Lake:
    """The raw (bronze), cleaned (silver) and published (gold) tables under one root directory."""

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

        def partitioned(
            path: str, schema: str, *partition_by: str
        ) -> DatePartitionedTable:
            return DatePartitionedTable(
                spark, f"{self.root}/{path}", schema, partition_by, file_format
            )

        def snapshot(path: str, schema: str) -> SnapshotTable:
            return SnapshotTable(spark, f"{self.root}/{path}", schema, file_format)

        self.bronze = {
            "markets": partitioned(
                "bronze/markets", schemas.BRONZE_MARKETS, "source", "ingestion_date"
            ),
            "tickers": partitioned(
                "bronze/tickers", schemas.BRONZE_TICKERS, "source", "ingestion_date"
            ),
            "global": partitioned(
                "bronze/global", schemas.BRONZE_GLOBAL, "ingestion_date"
            ),
        }
        self.quarantine = {
            feed.name: partitioned(
                f"quarantine/{feed.name}",
                schemas.QUARANTINE,
                "ingestion_date",
                "run_id",
            )
            for feed in FEEDS
        }

        self.prices = partitioned("silver/prices", schemas.PRICES, "date")
        self.tickers = partitioned("silver/tickers", schemas.TICKERS, "date")
        self.unified = snapshot("silver/unified", schemas.UNIFIED)
        self.unified_history = partitioned(
            "silver/unified_history", schemas.UNIFIED_HISTORY, "date"
        )
        self.latest_prices = snapshot("silver/latest_prices", schemas.LATEST_PRICES)
        self.identity_sightings = partitioned(
            "silver/identity_sightings",
            schemas.IDENTITY_OBSERVATIONS,
            "date",
            "batch_id",
        )
        self.identity_history = snapshot(
            "silver/identity_history", schemas.IDENTITY_HISTORY
        )

        self.top_coins = snapshot("gold/top_coins", schemas.TOP_COINS)
        self.market_sentiment = partitioned(
            "gold/market_sentiment", schemas.MARKET_SENTIMENT, "date", "snapshot_id"
        )
        self.volatility_ranking = snapshot(
            "gold/volatility_ranking", schemas.VOLATILITY_RANKING
        )
        self.sentiment_history = partitioned(
            "gold/sentiment_history", schemas.SENTIMENT_HISTORY, "date"
        )
        self.pair_sketches = partitioned(
            "gold/pair_sketches", schemas.PAIR_SKETCHES, "date"
        )

    def superseded(self) -> list[str]:
        """Return the paths of all superseded snapshot versions. Retention is up to the lake's owner."""
        tables = [
            table for table in vars(self).values() if isinstance(table, SnapshotTable)
        ]
        return [path for table in tables for path in table.superseded()]

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch directory for a standalone job."""
        return cls(spark, new_scratch_path(spark, "lake"))
