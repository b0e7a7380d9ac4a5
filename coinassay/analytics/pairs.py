"""Price time series analytics per exchange pair. The data is skewed: one pair may have a third of all polls."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from coinassay.functions.market import pct_change
from coinassay.functions.numbers import percent
from coinassay.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    to_micros,
    period_number,
)
from coinassay.operators.frames import POLL_ORDER
from coinassay.operators.timeline import preceding_max, first_non_null_after
from coinassay.records import build_quote_timeline, select_quotes
from coinassay.sources.inputs import ticker_records

GRAINS = ("day", "week", "month")


def build_candles(tickers: DataFrame) -> DataFrame:
    """Build daily, weekly and monthly OHLC candles for each symbol.

    Weekly and monthly candles are rolled up from the daily ones, so the quotes are aggregated only once.
    """
    price = col("exchange_price_usd")
    order_key = struct(*POLL_ORDER)
    daily_candles = (
        select_quotes(tickers, "date")
        .distinct()
        .groupBy("symbol", "date")
        .agg(
            min_by(price, order_key).alias("open_price"),
            F.max(price).alias("max_price"),
            F.min(price).alias("min_price"),
            max_by(price, order_key).alias("close_price"),
            count("*").alias("quotes"),
        )
    )
    starts = {
        "day": col("date"),
        "week": trunc("date", "week"),
        "month": trunc("date", "month"),
    }
    periods = array(
        *[
            struct(lit(grain).alias("grain"), starts[grain].alias("period_start"))
            for grain in GRAINS
        ]
    )
    return (
        daily_candles.select("*", inline(periods))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            min_by("open_price", "date").alias("open_price"),
            F.max("max_price").alias("max_price"),
            F.min("min_price").alias("min_price"),
            max_by("close_price", "date").alias("close_price"),
            F.sum("quotes").alias("quotes"),
        )
        .withColumn("range_pct", pct_change("min_price", "max_price"))
    )


def compute_time_weighted_prices(
    tickers: DataFrame, max_duration: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP) for each symbol.

    A price is valid until the next quote, capped at ``max_duration``, and its interval is split at day boundaries.
    A quote superseded by a correction or redelivery has zero duration.
    """
    with_next = build_quote_timeline(tickers).with_running(
        next_at=first_non_null_after("ingestion_timestamp")
    )
    start = unix_micros("ingestion_timestamp")
    end = least(unix_micros("next_at"), start + to_micros(max_duration))
    days = sequence(
        period_number("ingestion_timestamp", MICROS_PER_DAY),
        period_number(timestamp_micros(end - 1), MICROS_PER_DAY),
    )
    duration = least(end, (col("day") + 1) * MICROS_PER_DAY) - greatest(
        start, col("day") * MICROS_PER_DAY
    )
    return (
        with_next.filter(end > start)
        .withColumn("day", explode(days))
        .groupBy("symbol", date_from_unix_date(col("day").cast("int")).alias("date"))
        .agg(
            (F.sum(duration) / MICROS_PER_SECOND).alias("covered_seconds"),
            (F.sum(duration * col("exchange_price_usd")) / F.sum(duration)).alias(
                "avg_price"
            ),
        )
    )


def compute_max_drawdowns(tickers: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery timestamps.

    Quotes are grouped into drawdown periods, each ending when the price reaches the running peak again.
    Only a period's last quote can be a recovery, so one aggregation finds both trough and recovery.
    It only needs the quotes that reach the peak and the largest drawdowns in each timeline slice.
    """
    price = col("exchange_price_usd")
    timestamp = col("ingestion_timestamp")
    timeline = build_quote_timeline(tickers)
    with_peaks = timeline.with_running(
        last_touch=preceding_max(struct(price.alias("price"), *POLL_ORDER)),
        first_touch=preceding_max(
            struct(price.alias("price"), (-unix_micros(timestamp)).alias("negated_at"))
        ),
    )
    peak = col("last_touch.price")
    drawdown = when(price < peak, percent(peak - price, peak))
    # A redelivered peak quote would otherwise be counted as the recovery from its own peak.
    is_duplicate = col("last_touch.record_id").eqNullSafe(col("record_id"))
    candidates = with_peaks.withColumn(
        "deepest", F.max(drawdown).over(timeline.same_slice)
    ).filter((drawdown.isNull() & ~is_duplicate) | (drawdown == col("deepest")))
    periods = candidates.groupBy("symbol", "last_touch").agg(
        F.min(
            when(
                drawdown.isNotNull(),
                struct((-drawdown).alias("negated_pct"), *POLL_ORDER),
            )
        ).alias("trough"),
        timestamp_micros(-F.max("first_touch.negated_at")).alias("peak_at"),
        F.min(when(price >= peak, timestamp)).alias("recovered_at"),
    )
    period_summary = struct(
        (-col("trough.negated_pct")).alias("max_drawdown_pct"),
        peak.alias("peak_price"),
        "peak_at",
        col("trough.ingestion_timestamp").alias("trough_at"),
        "recovered_at",
    )
    max_drawdowns = periods.groupBy("symbol").agg(
        min_by(period_summary, "trough").alias("worst")
    )
    return max_drawdowns.select("symbol", "worst.*").fillna({"max_drawdown_pct": 0.0})


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily, weekly and monthly OHLC candles for each pair."""
    return build_candles(ticker_records(spark, data_dir))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's daily time-weighted average price, which limits the effect of polling bursts."""
    return compute_time_weighted_prices(ticker_records(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's maximum drawdown, with its peak, trough and recovery timestamps."""
    return compute_max_drawdowns(ticker_records(spark, data_dir))
