"""Validate landed API responses and unpack them into records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    try_parse_json,
    try_variant_get,
    unix_micros,
    when,
    xxhash64,
)

from coinassay.functions.times import ALL_DATES, DateRange, utc_date
from coinassay.operators.frames import with_pushdown_barrier
from coinassay.sources.feeds import Feed
from coinassay.sources.inputs import read_input

BLANK_BODY_PATTERN = r"^[ \t\r\n]*\z"


def read_payloads(
    spark: SparkSession, landing: str, feed: Feed, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Read a feed's landed responses whose run time falls within ``dates``."""
    return read_input(spark, landing, feed.payload_table).filter(dates.covers("run_at"))


def _is_http_success() -> Column:
    return coalesce(col("http_status").between(200, 299), lit(False))


def _parse(payloads: DataFrame) -> DataFrame:
    """Add ``parsed``: an array starting with the body, or null unless the response is 2xx and exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the body is wrapped
    in an array with its hash appended as a sentinel. If the sentinel is the second element, the body had
    no trailing content.

    The parser rejects numbers over 1,000 digits, nesting over 1,000 levels, and duplicate keys unless the
    session uses ``session.JSON_SETTINGS``. Such bodies are treated as malformed and quarantined.
    """
    sentinel = xxhash64("body")
    wrapped_body = concat(lit("["), "body", lit(","), sentinel.cast("string"), lit("]"))
    parsed_payloads = payloads.withColumn(
        "parsed", when(_is_http_success(), try_parse_json(wrapped_body))
    )
    sentinel_matches = try_variant_get("parsed", "$[1]", "bigint") == sentinel
    return parsed_payloads.withColumn("parsed", when(sentinel_matches, col("parsed")))


def with_parsed_body(payloads: DataFrame, data_type: str) -> DataFrame:
    """Add ``document``: the body parsed as ``data_type``. Values that cannot be cast, at any depth, become null."""
    return (
        _parse(payloads)
        .withColumn("document", try_variant_get("parsed", "$[0]", data_type))
        .drop("parsed")
    )


def _extract_elements(feed: Feed, record_type: str) -> Column:
    """Extract a parsed body's elements, with null for non-objects. Return null if the body has the wrong shape."""
    if feed.answers_with_list:
        return try_variant_get("parsed", "$[0]", f"array<{record_type}>")
    record = try_variant_get("parsed", "$[0]", record_type)
    return when(record.isNotNull(), array(record))


def _serialize_elements(feed: Feed, keep_json: bool) -> Column:
    """Serialize each element to JSON. This is optional because it costs as much as extracting the fields."""
    if not keep_json:
        return array().cast("array<string>")
    return (
        try_variant_get("parsed", "$[0]", "array<string>")
        if feed.answers_with_list
        else array("body")
    )


def _with_reject_reason(payloads: DataFrame, **columns: Column) -> DataFrame:
    reason = (
        when(~_is_http_success(), "http_error")
        .when(
            col("body").isNull() | col("body").rlike(BLANK_BODY_PATTERN), "empty_body"
        )
        .when(isnull("parsed"), "malformed_json")
        .when(isnull("elements"), "wrong_shape")
        .when(exists("elements", isnull), "bad_elements")
    )
    parsed_payloads = _parse(payloads).withColumns(columns)
    rejected_body = when(isnotnull("reason"), col("body"))
    return (
        parsed_payloads.withColumn("reason", reason)
        .withColumn("body", rejected_body)
        .drop("parsed")
    )


def validate_payloads(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Validate payloads without unpacking them, adding a rejection ``reason`` that is null for valid ones.

    The result is much smaller than the input: only rejected payloads keep their ``body``, and
    ``elements`` holds just the ``symbol`` of each element, or null for a non-object element.
    """
    return _with_reject_reason(
        payloads, elements=_extract_elements(feed, "struct<symbol: string>")
    )


def parse_payloads(
    payloads: DataFrame, feed: Feed, keep_json: bool = True
) -> DataFrame:
    """Validate payloads and keep full elements, so ``explode_records`` and ``get_rejected_payloads`` can share one parse."""
    return _with_reject_reason(
        payloads,
        elements=_extract_elements(feed, feed.record_type),
        texts=_serialize_elements(feed, keep_json),
    )


def extract_record_symbols(validated_payloads: DataFrame) -> DataFrame:
    """Return the payload ID, run time, position and ``symbol`` of each object in the usable payloads."""
    elements = validated_payloads.select(
        "payload_id",
        "run_at",
        posexplode_outer("elements").alias("position", "element"),
    )
    return elements.filter(isnotnull("element")).select(
        "payload_id", "run_at", "position", "element.symbol"
    )


def _records(payloads: DataFrame, elements: Column, texts: Column) -> DataFrame:
    lineage_columns = (
        ["payload_id", "page"] if "page" in payloads.columns else ["payload_id"]
    )
    zipped_elements = arrays_zip(elements.alias("record"), texts.alias("raw_json"))
    return (
        payloads.select(
            *lineage_columns,
            "run_at",
            posexplode(zipped_elements).alias("position", "element"),
        )
        .filter(isnotnull("element.record"))
        .select(
            *lineage_columns,
            "position",
            "element.*",
            col("run_at").alias("ingestion_timestamp"),
            utc_date("run_at").alias("ingestion_date"),
        )
    )


def unpack_payloads(
    payloads: DataFrame, feed: Feed, keep_json: bool = True
) -> DataFrame:
    """Explode usable payloads into one row per object, with its position, declared fields and full JSON.

    Strings are preserved exactly. Unquoted numbers are normalized (``0.50`` becomes ``0.5``) and rounded
    if they exceed 38 digits. ``raw_json`` is null unless ``keep_json`` is true.
    """
    return _records(
        _parse(payloads),
        _extract_elements(feed, feed.record_type),
        _serialize_elements(feed, keep_json),
    )


def explode_records(parsed_payloads: DataFrame) -> DataFrame:
    """Explode the output of ``parse_payloads`` into the same rows that ``unpack_payloads`` returns."""
    return _records(parsed_payloads, col("elements"), col("texts"))


def get_rejected_payloads(validated_payloads: DataFrame, feed: Feed) -> DataFrame:
    """Return rejected payloads with their original bodies and the positions of any non-object elements."""
    bad_positions = array_compact(
        transform("elements", lambda element, index: when(element.isNull(), index))
    )
    return (
        with_pushdown_barrier(validated_payloads.drop("texts"))
        .filter(isnotnull("reason"))
        .select(
            lit(feed.name).alias("feed"),
            "payload_id",
            "run_at",
            "http_status",
            "reason",
            bad_positions.alias("bad_positions"),
            "body",
            utc_date("run_at").alias("ingestion_date"),
            unix_micros("run_at").alias("run_id"),
        )
    )
