"""Readers for feed data stored as JSON files rather than as payload tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    raise_error,
    regexp_extract,
    timestamp_seconds,
    when,
)

from coinassay.functions.times import ALL_DATES, DateRange
from coinassay.sources.feeds import Feed
from coinassay.storage.tables import DatePartitionedTable

# Response file names hold the run time in epoch seconds and the payload ID, e.g. 1710288405-17.json.
RESPONSE_FILE_PATTERN = r"^(\d+)-(\d+)\.json$"


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read ``<run second>-<number>.json`` files as payload rows, one successful response per file.

    A ``.json`` file with any other name fails the read rather than being skipped.
    """
    reader = spark.read.options(recursiveFileLookup="true", pathGlobFilter="*.json")
    file_name = col("_metadata.file_name")
    validated_name = when(file_name.rlike(RESPONSE_FILE_PATTERN), file_name).otherwise(
        raise_error(concat(lit("Not named <run second>-<number>.json: "), file_name))
    )
    return reader.text(path, wholetext=True).select(
        regexp_extract(validated_name, RESPONSE_FILE_PATTERN, 2)
        .cast("bigint")
        .alias("payload_id"),
        timestamp_seconds(
            regexp_extract(validated_name, RESPONSE_FILE_PATTERN, 1).cast("bigint")
        ).alias("run_at"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )


def read_archive(
    spark: SparkSession, path: str, feed: Feed, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Read JSON Lines records from the ``ingestion_date=YYYY-MM-DD`` partitions within ``dates``.

    Each line holds the feed's fields plus ``record_id`` and ``ingestion_timestamp``. The output follows the
    layout of unpacked payloads. A malformed line fails the read, because archives are expected to be intact.
    """
    archive = DatePartitionedTable(
        spark,
        path,
        "value string, ingestion_date date",
        ("ingestion_date",),
        file_format="text",
    )
    line_schema = feed.record_type.replace(
        "struct<", "struct<record_id: bigint, ingestion_timestamp: timestamp, ", 1
    )
    lines = archive.read(dates).withColumn(
        "record", from_json("value", line_schema, {"mode": "FAILFAST"})
    )
    return lines.select(
        "record.record_id",
        lit(None).cast("bigint").alias("payload_id"),
        lit(0).alias("position"),
        "record",
        col("value").alias("raw_json"),
        "record.ingestion_timestamp",
        "ingestion_date",
    )
