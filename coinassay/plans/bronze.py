"""Bronze layer: flatten landed API responses and add ingestion metadata, without cleaning.

Each date partition holds its latest run that produced records, so loads are idempotent and a failed
rerun overwrites nothing. Every row retains its raw JSON, and invalid payloads are quarantined.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    to_json,
    unix_micros,
    when,
)

from coinassay.functions.market import is_dollar_pair
from coinassay.functions.numbers import (
    zero_if_null,
    parse_integer,
    parse_number,
    truncate_to_long,
)
from coinassay.functions.times import (
    ALL_DATES,
    DateRange,
    lookup_date_count,
    collect_distinct_dates,
    rows_per_date,
    utc_date,
)
from coinassay.operators.frames import (
    with_pushdown_barrier,
    flatten_structs,
    get_latest_per_key,
    union_all,
)
from coinassay.operators.skew import skew_join
from coinassay.records import LISTING_NUMERIC_FIELDS
from coinassay.session import cached, run_in_parallel
from coinassay.sources.feeds import FEEDS, GLOBAL, MARKETS, TICKERS, Feed
from coinassay.sources.inputs import read_input
from coinassay.sources.json_files import read_archive
from coinassay.sources.payloads import (
    parse_payloads,
    read_payloads,
    extract_record_symbols,
    explode_records,
    get_rejected_payloads,
    unpack_payloads,
)
from coinassay.storage.lake import Lake
from coinassay.storage.tables import WriteResult

# Maps bronze column names to the ticker feed's string fields.
TICKER_STRING_FIELDS = {
    "symbol": "symbol",
    "last_price": "lastPrice",
    "volume": "volume",
    "price_change_percent": "priceChangePercent",
    "high_price": "highPrice",
    "low_price": "lowPrice",
}

# Stored in bronze for reprocessing and ordering, but not useful in job output.
_INTERNAL_COLUMNS = ("record_id", "page", "position", "raw_json")


def _flatten_records(records: DataFrame, feed: Feed, *fields: Column) -> DataFrame:
    """Replace the ``record`` struct with typed columns and add a ``source`` column."""
    if "record_id" not in records.columns:
        records = records.withColumn("record_id", col("payload_id"))
    return records.select("*", *fields, lit(feed.source).alias("source")).drop("record")


def market_rows(records: DataFrame) -> DataFrame:
    """Convert unpacked coin listings to bronze rows. Malformed numbers become null without affecting other fields."""
    string_columns = [col(f"record.{name}") for name in ("id", "symbol", "name")]
    numeric_columns = [
        parse_number(f"record.{name}").alias(name)
        for name in ("current_price", *LISTING_NUMERIC_FIELDS.values())
    ]
    return _flatten_records(
        records,
        MARKETS,
        *string_columns,
        *numeric_columns,
        parse_number("record.roi.times").alias("roi_times"),
        col("record.roi.currency").alias("roi_currency"),
        parse_number("record.roi.percentage").alias("roi_percentage"),
    )


def _filter_watched_pairs(records: DataFrame, watched: DataFrame | None) -> DataFrame:
    if watched is None:
        return records.filter(is_dollar_pair("symbol"))
    symbols_df = watched.select("symbol").distinct()
    return skew_join(
        records,
        symbols_df,
        ["symbol"],
        ["payload_id", "position"],
        "inner",
        table_rows=watched.count(),
    )


def flatten_tickers(records: DataFrame) -> DataFrame:
    """Flatten unpacked tickers for all pairs, leaving price and volume fields as strings."""
    string_columns = [
        col(f"record.{field}").alias(name)
        for name, field in TICKER_STRING_FIELDS.items()
    ]
    return _flatten_records(
        records,
        TICKERS,
        *string_columns,
        parse_integer("record.count").alias("trade_count"),
    )


def ticker_rows(records: DataFrame, watched: DataFrame | None = None) -> DataFrame:
    """Return bronze rows for the pairs in the ``symbol`` column of ``watched``, or for USDT pairs by default."""
    return _filter_watched_pairs(flatten_tickers(records), watched)


def global_to_bronze(records: DataFrame) -> DataFrame:
    """Convert unpacked market summaries to bronze rows. Missing or malformed metrics default to 0."""
    data = col("record.data")
    total_columns = []
    raw_totals = {
        "total_market_cap_usd": data.total_market_cap.usd,
        "total_volume_usd": data.total_volume.usd,
    }
    for name, raw in raw_totals.items():
        parsed = parse_number(raw)
        total_columns += [
            zero_if_null(parsed).alias(name),
            when(parsed.isNull(), "0").otherwise(raw).alias(f"{name}_text"),
        ]
    active_count = data.active_cryptocurrencies
    return _flatten_records(
        records,
        GLOBAL,
        *total_columns,
        zero_if_null(parse_number(data.market_cap_percentage.btc)).alias(
            "btc_dominance"
        ),
        zero_if_null(parse_number(data.market_cap_percentage.eth)).alias(
            "eth_dominance"
        ),
        coalesce(
            parse_integer(active_count),
            truncate_to_long(parse_number(active_count)),
            lit(0),
        ).alias("active_cryptocurrencies"),
    )


def history_to_bronze(records: DataFrame, feed: Feed) -> DataFrame:
    """Convert ``market_records`` or ``ticker_records`` to bronze rows, to bootstrap a lake from existing history."""
    return flatten_structs(
        records.withColumn("raw_json", to_json(struct("*")))
    ).withColumns(
        {
            "payload_id": lit(None).cast("bigint"),
            "position": lit(0),
            "source": lit(feed.source),
            "ingestion_date": utc_date("ingestion_timestamp"),
        }
    )


def get_latest_runs(
    parsed_df: DataFrame, feed: Feed, watched: DataFrame | None = None
) -> DataFrame:
    """Return the ``run_at`` of each date's latest run with records. One row per date, so it is safe to broadcast."""
    records = extract_record_symbols(parsed_df)
    if feed == TICKERS:
        records = _filter_watched_pairs(records, watched)
    return (
        records.groupBy(utc_date("run_at"))
        .agg(F.max("run_at").alias("run_at"))
        .select("run_at")
    )


def get_daily_summaries(payloads: DataFrame) -> DataFrame:
    """Return the latest valid market summary for each date as a bronze row."""
    return get_latest_per_key(
        global_to_bronze(unpack_payloads(payloads, GLOBAL)), ["ingestion_date"]
    )


def load_feed(
    lake: Lake,
    feed: Feed,
    payloads: DataFrame,
    watched: DataFrame | None = None,
    before_replacing: Callable[[set[date]], None] | None = None,
) -> WriteResult:
    """Write a feed's records to bronze and its invalid payloads to the quarantine table.

    Each payload is parsed once for both tables. Records from the selected runs are written without a
    shuffle. Only date partitions with incoming records are overwritten. ``before_replacing`` is called
    with those dates before the overwrite.
    """
    with cached(parse_payloads(payloads, feed)) as parsed_df:
        if feed == GLOBAL:
            bronze_df = get_latest_per_key(
                global_to_bronze(explode_records(parsed_df)), ["ingestion_date"]
            )
            if before_replacing:
                before_replacing(
                    set(collect_distinct_dates(bronze_df, "ingestion_date"))
                )
        else:
            latest_runs_df = get_latest_runs(parsed_df, feed, watched).dropna()
            run_micros_by_date = dict(
                latest_runs_df.select(
                    utc_date("run_at"), unix_micros("run_at")
                ).collect()
            )
            records = explode_records(
                parsed_df.filter(
                    unix_micros("run_at").isin(sorted(run_micros_by_date.values()))
                )
            )
            bronze_df = (
                market_rows(records)
                if feed == MARKETS
                else ticker_rows(records, watched)
            )
            if before_replacing:
                before_replacing(set(run_micros_by_date))
        write_result, _ = run_in_parallel(
            lake.spark,
            lambda: lake.bronze[feed.name].replace(bronze_df, regroup=False),
            lambda: lake.quarantine[feed.name].replace(
                get_rejected_payloads(parsed_df, feed)
            ),
        )
    return write_result


def reload_markets(lake: Lake, payloads: DataFrame) -> DataFrame:
    """Reload listing payloads into bronze and report whether each date partition was kept, replaced or added.

    Only partitions about to be overwritten are counted beforehand. The rest are untouched, so their counts do not change.
    """
    table = lake.bronze[MARKETS.name]
    previous_counts: dict[date, int] = {}

    def capture_previous_counts(dates: set[date]) -> None:
        previous_counts.update(rows_per_date(table.read(dates), "ingestion_date"))

    write_result = load_feed(
        lake, MARKETS, payloads, before_replacing=capture_previous_counts
    )
    is_untouched = ~col("ingestion_date").isin(sorted(write_result.dates))
    rows_before = when(is_untouched, count("*")).otherwise(
        lookup_date_count(previous_counts, "ingestion_date")
    )
    outcome = (
        when(is_untouched, "kept").when(rows_before > 0, "replaced").otherwise("added")
    )
    return (
        table.read()
        .groupBy("ingestion_date")
        .agg(
            outcome.alias("outcome"),
            rows_before.alias("rows_before"),
            count("*").alias("rows_after"),
            count_distinct("id").alias("coins"),
            F.max("ingestion_timestamp").alias("last_ingestion"),
        )
    )


def run_bronze(
    lake: Lake,
    landing: str,
    dates: DateRange = ALL_DATES,
    watched: DataFrame | None = None,
) -> dict[str, WriteResult]:
    """Load all three feeds' payloads for runs within ``dates`` and return the write result per feed."""
    load_tasks = [
        partial(
            load_feed,
            lake,
            feed,
            read_payloads(lake.spark, landing, feed, dates),
            watched,
        )
        for feed in FEEDS
    ]
    return {
        feed.name: result
        for feed, result in zip(FEEDS, run_in_parallel(lake.spark, *load_tasks))
    }


def backfill_archive(
    lake: Lake, feed: Feed, folder: str, dates: DateRange = ALL_DATES
) -> WriteResult:
    """Backfill the bronze market or ticker table from date-partitioned JSON Lines, keeping every poll for each date."""
    to_bronze = {MARKETS: market_rows, TICKERS: ticker_rows}[feed]
    records = read_archive(lake.spark, folder, feed, dates)
    if feed == TICKERS:
        # Block predicate pushdown, or Spark parses each line twice: for the symbol filter and for the projection.
        records = with_pushdown_barrier(records)
    return lake.bronze[feed.name].replace(to_bronze(records), regroup=False)


def summarize_bronze_partitions(lake: Lake) -> DataFrame:
    """Return the latest ingestion timestamp and row count for each feed and date partition."""
    all_feeds_df = union_all(
        table.read().select(
            lit(name).alias("feed"), "ingestion_date", "ingestion_timestamp"
        )
        for name, table in lake.bronze.items()
    )
    return all_feeds_df.groupBy("feed", "ingestion_date").agg(
        F.max("ingestion_timestamp").alias("ingestion_timestamp"),
        count("*").alias("row_count"),
    )


def _load_single_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lake.scratch(spark)
    load_feed(lake, feed, read_payloads(spark, data_dir, feed))
    return lake.bronze[feed.name].read()


def bronze_markets_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the coin listing into bronze and return the stored rows."""
    return _load_single_feed(spark, data_dir, MARKETS).drop(*_INTERNAL_COLUMNS)


def bronze_tickers_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exchange's USDT pairs into bronze and return the stored rows."""
    return _load_single_feed(spark, data_dir, TICKERS).drop(*_INTERNAL_COLUMNS)


def bronze_global_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each date's latest market summary into bronze and return the stored rows."""
    return _load_single_feed(spark, data_dir, GLOBAL).select(
        "ingestion_date",
        "total_market_cap_usd",
        "total_volume_usd",
        "btc_dominance",
        "eth_dominance",
        "active_cryptocurrencies",
        "raw_json",
        "ingestion_timestamp",
        "source",
    )


def bronze_stage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all three feeds and return each date partition's ingestion timestamp and row count."""
    lake = Lake.scratch(spark)
    run_bronze(lake, data_dir)
    return summarize_bronze_partitions(lake)


def watched_pairs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers for watched pairs, across all runs and quote currencies."""
    records = unpack_payloads(
        read_payloads(spark, data_dir, TICKERS), TICKERS, keep_json=False
    )
    tickers_df = ticker_rows(records, read_input(spark, data_dir, "watched_pairs"))
    return tickers_df.select(
        "payload_id", "symbol", "last_price", "volume", "ingestion_timestamp"
    )
