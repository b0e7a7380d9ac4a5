"""Input table schemas and readers. Each table is a ``<table>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from coinassay.functions.times import from_micros

_PAGED_PAYLOAD_SCHEMA = (
    "payload_id bigint, run_at timestamp, page int, http_status int, body string"
)

INPUT_SCHEMAS = {
    # One landed response per row.
    "market_payloads": _PAGED_PAYLOAD_SCHEMA,
    "ticker_payloads": _PAGED_PAYLOAD_SCHEMA,
    "global_payloads": "payload_id bigint, run_at timestamp, http_status int, body string",
    # One poll of one coin or pair per row. A redelivery is an exact duplicate; a correction has
    # the same poll time and a higher record_id.
    "market_records": """
        record_id bigint, id string, symbol string, name string, image string, current_price double,
        market_cap double, total_volume double, price_change_percentage_24h double,
        price_change_percentage_1h_in_currency double, price_change_percentage_7d_in_currency double,
        circulating_supply double, ath double, roi struct<times: double, currency: string, percentage: double>,
        ingestion_timestamp timestamp, landed_at timestamp, source string""",
    "ticker_records": """
        record_id bigint, symbol string, last_price string, volume string, price_change_percent string,
        high_price string, low_price string, trade_count bigint,
        ingestion_timestamp timestamp, landed_at timestamp, source string""",
    # The exchange's trading pairs, and the user watchlist of pairs to collect.
    "exchange_pairs": "symbol string, base_asset string, quote_asset string, pair_status string",
    "watched_pairs": "symbol string, added_at timestamp",
}


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))


def market_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "market_records")


def ticker_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ticker_records")


def split_by_arrival_time(df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split records or payloads into ``num_splits`` equal-width intervals of arrival time."""
    arrival_time = col("landed_at" if "landed_at" in df.columns else "run_at")
    min_micros, max_micros = df.agg(
        unix_micros(F.min(arrival_time)), unix_micros(F.max(arrival_time))
    ).first()
    min_micros, max_micros = min_micros or 0, max_micros or 0
    bounds = [
        from_micros(min_micros + (max_micros + 1 - min_micros) * i // num_splits)
        for i in range(num_splits + 1)
    ]
    return [
        df.filter((arrival_time >= start) & (arrival_time < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def stream_input(
    spark: SparkSession, input_dir: str, table: str, bytes_per_batch: int
) -> DataFrame:
    """Stream files from a table's directory, limiting each micro-batch to roughly ``bytes_per_batch``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(input_path(input_dir, table))
