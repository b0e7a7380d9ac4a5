"""Base classes and shared settings for live tables.

Rows can arrive arbitrarily late and must not be dropped, so no watermark can be set and Spark's state store
would grow without bound. State is kept in append-only tables instead. Each micro-batch reads only the hours and
key buckets it affects, and writes roughly as much data as it contains. Writes are idempotent per batch ID,
which together with the streaming checkpoint gives exactly-once processing across restarts.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coinassay.sources.inputs import stream_input
from coinassay.storage.tables import DatePartitionedTable, SnapshotTable
from coinassay.streaming.logs import BucketSet, PartialAggregateLog, RecordLog

BYTES_PER_BATCH = 64 * 2**30

# Input columns required to build priced listings and quotes.
LISTING_INPUT_COLUMNS = (
    "record_id",
    "id",
    "symbol",
    "current_price",
    "ingestion_timestamp",
)
QUOTE_INPUT_COLUMNS = ("record_id", "symbol", "last_price", "ingestion_timestamp")


def trigger(every: str | None) -> dict[str, str | bool]:
    """Return trigger options: ``processingTime`` if the ``every`` interval is set, otherwise ``availableNow``."""
    return {"processingTime": every} if every else {"availableNow": True}


class LiveTable(ABC):
    """A table stored under ``root`` and updated by streaming one or more input tables from a landing directory."""

    # Maps each input table name to the columns read from it.
    inputs: Mapping[str, tuple[str, ...]]
    table: DatePartitionedTable | SnapshotTable

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the stateless transformations, given one stream per input table."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of prepared rows to the stored tables. Must be idempotent."""

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self.table.read().drop("batch_id", "cell")

    def start(
        self,
        landing_dir: str,
        every: str | None = None,
        bytes_per_batch: int = BYTES_PER_BATCH,
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger at interval ``every`` or, if unset, process available data and stop."""
        streams = [
            stream_input(self.spark, landing_dir, name, bytes_per_batch).select(
                *columns
            )
            for name, columns in self.inputs.items()
        ]
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.absorb)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger(every))
            .start()
        )

    def catch_up(
        self, landing_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> None:
        """Process all data that has arrived since the last call, then stop."""
        self.start(landing_dir, bytes_per_batch=bytes_per_batch).awaitTermination()


class LiveAggregateTable(LiveTable):
    """A live table built from per-batch partial aggregates. Prepared rows must include ``cell`` and ``date``."""

    log_schema: str
    identity: tuple[str, ...] = ("record_id",)
    partial_schema: str

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.log = RecordLog(spark, f"{root}/log", self.log_schema, self.identity)
        self.partials = PartialAggregateLog(
            spark, f"{root}/partials", self.partial_schema, self.merge
        )

    @abstractmethod
    def summarise(
        self, new_records: DataFrame, buckets: BucketSet, batch_id: int
    ) -> DataFrame:
        """Compute a batch's partial aggregates, with a ``date`` column. ``new_records`` are already in the log."""

    @abstractmethod
    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates into as few rows as possible, preserving ``date``."""

    def publish(self, buckets: BucketSet) -> None:
        """Hook called after the partial aggregates for ``buckets`` have been written."""

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets = BucketSet.of(batch_df)
        if buckets.numbers:
            new_records = self.log.append_unseen(batch_df, batch_id, buckets)
            self.partials.add(self.summarise(new_records, buckets, batch_id), batch_id)
            self.publish(buckets)
