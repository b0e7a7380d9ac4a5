"""Streaming ingestion of response payloads into the record history tables.

The bronze layer keeps one run per date. The analytics, models and live tables need every poll, which this
stream appends to ``market_records`` and ``ticker_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    format_string,
    greatest,
    isnotnull,
    lit,
    raise_error,
    struct,
    try_multiply,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from coinassay.plans.bronze import market_rows, flatten_tickers
from coinassay.sources.feeds import MARKETS, TICKERS, Feed
from coinassay.sources.inputs import INPUT_SCHEMAS, input_path, stream_input
from coinassay.sources.payloads import unpack_payloads
from coinassay.streaming.live import BYTES_PER_BATCH, trigger

RECORD_TABLES = {MARKETS: "market_records", TICKERS: "ticker_records"}

# record_id packs payload_id (high bits) and position (low bits), so a retry is treated as a correction.
MAX_RECORDS_PER_PAYLOAD = 2**16


def payloads_to_records(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Flatten valid payloads into the feed's record schema, dropping records with no coin ID or pair symbol."""
    unpacked = unpack_payloads(payloads, feed, keep_json=False)
    if feed == MARKETS:
        roi_fields = {
            name: col(f"roi_{name}") for name in ("times", "currency", "percentage")
        }
        has_roi = greatest(*map(isnotnull, roi_fields.values()))
        roi_struct = when(
            has_roi, struct(*[value.alias(name) for name, value in roi_fields.items()])
        )
        records = (
            market_rows(unpacked).filter(isnotnull("id")).withColumn("roi", roi_struct)
        )
    else:
        records = flatten_tickers(unpacked).filter(isnotnull("symbol"))
    packed_id = try_multiply("payload_id", lit(MAX_RECORDS_PER_PAYLOAD)) + col(
        "position"
    )
    record_id = coalesce(
        when(col("position") < MAX_RECORDS_PER_PAYLOAD, packed_id),
        raise_error(
            format_string(
                "The records of payload %d cannot be numbered in 64 bits", "payload_id"
            )
        ),
    )
    with_metadata = records.withColumns(
        {"record_id": record_id, "landed_at": current_timestamp()}
    )
    return with_metadata.to(StructType.fromDDL(INPUT_SCHEMAS[RECORD_TABLES[feed]]))


def append_records(
    spark: SparkSession, data_dir: str, feed: Feed, every: str | None = None
) -> StreamingQuery:
    """Stream a feed's payloads into its record table exactly once. This must be the table's only writer."""
    table_name = RECORD_TABLES[feed]
    return (
        payloads_to_records(
            stream_input(spark, data_dir, feed.payload_table, BYTES_PER_BATCH), feed
        )
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{data_dir}/_checkpoints/{table_name}")
        .trigger(**trigger(every))
        .start(input_path(data_dir, table_name))
    )
