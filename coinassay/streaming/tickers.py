"""Streaming tables built from the exchange ticker feed."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    lag,
    lit,
    timestamp_micros,
    window,
)

from coinassay.functions.market import pct_change
from coinassay.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    to_micros,
    micros_between,
    period_number,
    period_start,
    utc_date,
)
from coinassay.operators.skew import skew_join
from coinassay.operators.timeline import Timeline, last_non_null_before
from coinassay.plans.bronze import ticker_rows
from coinassay.plans.silver import clean_tickers
from coinassay.records import select_quotes
from coinassay.session import cached, run_in_parallel
from coinassay.sources.feeds import TICKERS
from coinassay.sources.payloads import (
    parse_payloads,
    explode_records,
    get_rejected_payloads,
)
from coinassay.storage.schemas import QUARANTINE, QUOTE_METRIC_FIELDS
from coinassay.streaming.live import QUOTE_INPUT_COLUMNS, LiveTable, LiveAggregateTable
from coinassay.streaming.logs import BatchLog, BucketSet, cell
from coinassay.streaming.replay import replay_and_read


class LiveTickers(LiveTable):
    """Append-only table of cleaned ticker rows. Every run is retained; invalid payloads are quarantined."""

    inputs = {TICKERS.payload_table: ("payload_id", "run_at", "http_status", "body")}

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = f"payload_id bigint, symbol string, {QUOTE_METRIC_FIELDS}, ingestion_timestamp timestamp, date date"
        self.table = BatchLog(spark, f"{root}/table", schema)
        self.quarantine = BatchLog(
            spark, f"{root}/quarantine", QUARANTINE, "ingestion_date"
        )

    def prepare(self, payloads: DataFrame) -> DataFrame:
        return payloads

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        with cached(parse_payloads(batch, TICKERS, keep_json=False)) as parsed_df:
            clean_df = clean_tickers(
                ticker_rows(explode_records(parsed_df)), "payload_id"
            )
            run_in_parallel(
                self.spark,
                lambda: self.table.append(clean_df, batch_id),
                lambda: self.quarantine.append(
                    get_rejected_payloads(parsed_df, TICKERS), batch_id
                ),
            )


class _QuoteTableBase(LiveAggregateTable):
    inputs = {"ticker_records": QUOTE_INPUT_COLUMNS}
    log_schema = "symbol string, price double, ingestion_timestamp timestamp, record_id bigint, date date"

    def prepare(self, tickers: DataFrame) -> DataFrame:
        quotes = select_quotes(tickers, "date").withColumnRenamed(
            "exchange_price_usd", "price"
        )
        return quotes.withColumn("cell", cell("symbol"))


def _aggregate_price_ranges(grouped: GroupedData) -> DataFrame:
    aggregations = {"quotes": F.sum, "max_price": F.max, "min_price": F.min}
    return grouped.agg(
        *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    )


class LiveVolatility(_QuoteTableBase):
    """Price range per pair over 24-hour windows that slide by six hours, aligned to UTC midnight.

    Partial aggregates are stored as six-hour panes, and four panes are merged into a window on read. A late
    quote therefore adds one row to its own date instead of four rows across two dates.
    """

    partial_schema = "symbol string, pane_start timestamp, quotes bigint, max_price double, min_price double"

    def summarise(
        self, new_rows: DataFrame, buckets: BucketSet, batch_id: int
    ) -> DataFrame:
        pane = period_start("ingestion_timestamp", 6 * MICROS_PER_HOUR)
        price = col("price")
        partials = new_rows.withColumns(
            {
                "pane_start": pane,
                "quotes": lit(1),
                "max_price": price,
                "min_price": price,
            }
        )
        return self.merge(partials)

    def merge(self, partials: DataFrame) -> DataFrame:
        return _aggregate_price_ranges(partials.groupBy("date", "symbol", "pane_start"))

    def read(self) -> DataFrame:
        window_start = window("pane_start", "24 hours", "6 hours")["start"].alias(
            "window_start"
        )
        windows = _aggregate_price_ranges(
            self.partials.read().groupBy("symbol", window_start)
        )
        return windows.withColumn(
            "volatility_pct", pct_change("min_price", "max_price")
        )


class LiveJumpAlerts(_QuoteTableBase):
    """Alerts for price jumps between consecutive quotes. A late-arriving quote can raise or retract an alert.

    Each batch recomputes the alerts for every affected symbol and hour, using its batch ID as ``revision``.
    A non-alert marker row records the revision, so a revision with no alerts still supersedes earlier ones.
    """

    partial_schema = """
        record_id bigint, symbol string, ingestion_timestamp timestamp, price double, previous_at timestamp,
        previous_price double, move_pct double, hour bigint, revision bigint"""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        threshold_pct: float = 2.0,
        within: timedelta = timedelta(hours=1),
    ) -> None:
        super().__init__(spark, root)
        self.threshold_pct = threshold_pct
        self.within = to_micros(within)

    def summarise(
        self, new_rows: DataFrame, buckets: BucketSet, batch_id: int
    ) -> DataFrame:
        join_keys = ["symbol", "hour"]
        hour = period_number("ingestion_timestamp", MICROS_PER_HOUR)
        lookback_hours = math.ceil(self.within / MICROS_PER_HOUR)
        hour_offsets = range(-lookback_hours, lookback_hours + 1)
        # A new quote affects its own hour and those just after. Earlier hours are read only to find previous quotes.
        adjacent_hours = (
            new_rows.select(
                "symbol",
                hour.alias("own"),
                explode(lit(list(hour_offsets))).alias("shift"),
            )
            .groupBy("symbol", (col("own") + col("shift")).alias("hour"))
            .agg((F.max("shift") >= 0).alias("revised"))
        )
        history = (
            self.log.read_cells(buckets.shifted(hour_offsets))
            .withColumn("hour", hour)
            .drop("batch_id", "cell", "date")
        )
        alerts = (
            Timeline.of(
                skew_join(history, adjacent_hours, join_keys, ["record_id"], "inner"),
                ["symbol"],
                outline=history,
            )
            .with_running(
                previous_at=last_non_null_before("ingestion_timestamp"),
                previous_price=last_non_null_before("price"),
            )
            .withColumn("move_pct", pct_change("previous_price", "price"))
            .filter(micros_between("previous_at", "ingestion_timestamp") <= self.within)
            .filter(F.abs("move_pct") > self.threshold_pct)
        )
        metadata_cols = {
            "revision": lit(batch_id),
            "date": utc_date(timestamp_micros(col("hour") * MICROS_PER_HOUR)),
        }
        return (
            alerts.unionByName(adjacent_hours, allowMissingColumns=True)
            .filter("revised")
            .withColumns(metadata_cols)
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        is_alert = isnotnull("record_id")
        latest_markers = (
            partials.filter(~is_alert)
            .groupBy("symbol", "hour", "date")
            .agg(F.max("revision").alias("revision"))
        )
        active_alerts = skew_join(
            partials.filter(is_alert),
            latest_markers,
            latest_markers.columns,
            ["record_id"],
            "inner",
        )
        return active_alerts.unionByName(
            latest_markers, allowMissingColumns=True
        ).select(*partials.columns)

    def read(self) -> DataFrame:
        return (
            self.partials.read()
            .filter(isnotnull("record_id"))
            .drop("hour", "revision", "date")
        )


def _aggregate_session_spans(grouped: GroupedData) -> DataFrame:
    aggregations = {"first_quote_at": F.min, "last_quote_at": F.max, "quotes": F.sum}
    return grouped.agg(
        *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    )


class LiveFeedSessions(_QuoteTableBase):
    """Session windows of quote activity per pair. A late-arriving quote can merge two sessions.

    Partial aggregates are stored as spans within a single date and merged into sessions on read.
    """

    partial_schema = "symbol string, first_quote_at timestamp, last_quote_at timestamp, quotes bigint"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_silence: timedelta = timedelta(hours=25),
    ) -> None:
        super().__init__(spark, root)
        self.max_silence = to_micros(max_silence)

    def summarise(
        self, new_rows: DataFrame, buckets: BucketSet, batch_id: int
    ) -> DataFrame:
        quote_ts = col("ingestion_timestamp")
        return self.merge(
            new_rows.withColumns(
                {
                    "first_quote_at": quote_ts,
                    "last_quote_at": quote_ts,
                    "quotes": lit(1),
                }
            )
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        # A period is never longer than the session gap, so a pair's quotes within it belong to one session.
        period = period_number(
            "first_quote_at", min(self.max_silence, MICROS_PER_DAY)
        ).alias("period")
        return _aggregate_session_spans(
            partials.groupBy("date", "symbol", period)
        ).drop("period")

    def read(self) -> DataFrame:
        symbol_window = Window.partitionBy("symbol").orderBy("first_quote_at")
        gap_micros = micros_between(
            lag("last_quote_at").over(symbol_window), "first_quote_at"
        )
        spans = self.partials.read().withColumn(
            "after_silence", gap_micros > self.max_silence
        )
        sessions = spans.withColumn(
            "session", count_if("after_silence").over(symbol_window)
        )
        return _aggregate_session_spans(sessions.groupBy("symbol", "session")).drop(
            "session"
        )


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw exchange payloads as cleaned rows, exactly once, and return the final table."""
    return replay_and_read(spark, data_dir, LiveTickers)


def stream_sliding_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full history and return each pair's price range over sliding 24-hour windows."""
    return replay_and_read(spark, data_dir, LiveVolatility)


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price moves above 2% between polls at most an hour apart and return the final, unretracted alerts."""
    return replay_and_read(spark, data_dir, LiveJumpAlerts)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each pair's quotes to expose outages and delistings, and return the final sessions."""
    return replay_and_read(spark, data_dir, LiveFeedSessions)
