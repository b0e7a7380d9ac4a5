"""Tests that sketch-based estimates stay within their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    lit,
    timestamp_seconds,
    when,
)

from coinassay.analytics.estimates import (
    estimate_active_pairs,
    find_frequent_pairs,
    store_pair_sketches,
    estimate_volatility_quantiles,
)
from coinassay.sources.inputs import ticker_records
from tests.support import (
    at,
    make_input_df,
    records,
    sample_data_dir,
    run_named_sql,
    ticker,
    to_sorted_tuples,
)

DATA_DIR = sample_data_dir("sf0.1")


def test_quantile_rank_error_is_within_half_a_percent(spark):
    volatility_by_date = defaultdict(list)
    for poll in records(run_named_sql(DATA_DIR, "ticker_polls")):
        if (
            (poll["exchange_price_usd"] or 0) > 0
            and poll["high_24h"] is not None
            and poll["low_24h"]
        ):
            volatility_by_date[poll["date"]].append(
                (poll["high_24h"] - poll["low_24h"]) / poll["low_24h"] * 100
            )
    estimates = records(
        estimate_volatility_quantiles(ticker_records(spark, DATA_DIR).repartition(7))
    )
    assert {row["date"]: row["row_count"] for row in estimates} == {
        date: len(values) for date, values in volatility_by_date.items()
    }
    for row in estimates:
        values = sorted(volatility_by_date[row["date"]])
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = math.floor((q - 0.005) * len(values))
            max_rank = math.ceil((q + 0.005) * len(values))
            assert (
                values[min_rank - 1]
                <= row[name]
                <= values[min(max_rank, len(values) - 1)]
            )


def test_active_pair_estimates_merge_daily_sketches(spark, lake):
    """Day d has 60,000 consecutive symbols starting at 10,000 * d. The dates include a three-day gap."""
    days = [0, 1, 2, 6, 7, 8]
    polls_df = (
        spark.range(60_000)
        .withColumn("day", explode(lit(days)))
        .select(
            col("id").alias("record_id"),
            concat(col("id") + 10_000 * col("day"), lit("USDT")).alias("symbol"),
            lit("1").alias("last_price"),
            timestamp_seconds(
                int(at("03-01 12:00").timestamp()) + 86_400 * col("day")
            ).alias("ingestion_timestamp"),
            "day",
        )
    )
    for predicate in ("day < 7", "day >= 7", "day = 8"):
        store_pair_sketches(lake, polls_df.filter(predicate))
    assert lake.pair_sketches.read().agg(F.max(length("sketch"))).first()[0] < 20_000
    for day, (_, *estimates) in zip(
        days, to_sorted_tuples(estimate_active_pairs(lake)), strict=True
    ):
        week_start = min(other_day for other_day in days if other_day > day - 7)
        exact_counts = [
            60_000,
            60_000 + 10_000 * (day - week_start),
            60_000 + 10_000 * day,
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_empty_symbol_counts_as_active_pair(spark, lake):
    store_pair_sketches(
        lake,
        make_input_df(spark, "ticker_records", [ticker(1, "USDT", "03-01 00:00")] * 2),
    )
    assert to_sorted_tuples(estimate_active_pairs(lake).drop("date")) == [(1, 1, 1)]


def test_finds_frequent_pairs_when_cardinality_far_exceeds_counters(spark):
    row_id = col("id")
    symbol = (
        when(row_id % 3 == 0, "third")
        .when(row_id % 300 < 5, "one percent")
        .when(row_id % 300 == 5, "too rare")
        .otherwise(row_id.cast("string"))
    )
    polls_df = spark.range(300_000, numPartitions=9).select(symbol.alias("symbol"))
    frequent_pairs = {
        row["symbol"]: row for row in records(find_frequent_pairs(polls_df))
    }
    assert set(frequent_pairs) == {"third", "one percent"}
    for name, count in (("third", 100_000), ("one percent", 3000)):
        assert frequent_pairs[name]["total_rows"] == 300_000
        assert abs(frequent_pairs[name]["estimated_rows"] - count) <= 1500


def test_frequent_pairs_respect_support_bounds_on_sample_data(spark):
    counts = Counter(
        poll["pair"] for poll in records(run_named_sql(DATA_DIR, "ticker_polls"))
    )
    frequent_pairs = {
        row["symbol"]
        for row in records(find_frequent_pairs(ticker_records(spark, DATA_DIR)))
    }
    pairs_by_support = {
        support: {pair for pair, n in counts.items() if n >= support * counts.total()}
        for support in (0.01, 0.005)
    }
    assert (
        pairs_by_support[0.01]
        and pairs_by_support[0.01] <= frequent_pairs <= pairs_by_support[0.005]
    )
