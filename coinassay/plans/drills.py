"""Operational drills: simulate production scenarios on a data directory, using a scratch lake.

Each drill passes the input rows unchanged to the production functions, exercising batched loads,
reruns and restarts, and reports the resulting table state. Teams can use them to verify on their
own data that a migration, late-arriving data or a crash causes no data loss or duplicates.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from coinassay.functions.times import ALL_DATES, DateRange, get_max_date, start_of_day
from coinassay.plans.bronze import history_to_bronze, reload_markets
from coinassay.plans.daily import run_daily, count_table_rows
from coinassay.plans.gold import read_published_coins, run_gold, cast_totals_to_long
from coinassay.plans.incremental import (
    load_new_prices,
    merge_identities,
    merge_latest_prices,
    summarize_price_partitions,
    upsert_sentiment_history,
)
from coinassay.plans.silver import clean_prices, build_unified_from_raw
from coinassay.plans.validation import ValidationError
from coinassay.records import filter_by_poll_dates
from coinassay.sources.feeds import MARKETS
from coinassay.sources.inputs import (
    split_by_arrival_time,
    market_records,
    ticker_records,
)
from coinassay.sources.payloads import read_payloads
from coinassay.storage.lake import Lake

ONE_DAY = timedelta(days=1)


class _SimulatedFailure(Exception):
    """Raised to simulate a crash partway through a run."""


def _get_holdout_date(
    df: DataFrame, timestamp_col: str = "ingestion_timestamp"
) -> date:
    """Return the date to hold out of the initial load: the latest date with rows, or today if there are none."""
    return get_max_date(df, timestamp_col) or datetime.now(UTC).date()


def bronze_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the bronze listing from historical records, overwrite it from payloads, and compare each partition."""
    lake = Lake.scratch(spark)
    lake.bronze[MARKETS.name].replace(
        history_to_bronze(market_records(spark, data_dir), MARKETS)
    )
    return reload_markets(lake, read_payloads(spark, data_dir, MARKETS))


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prices that arrived before the last date, load the rest twice, and report the rows added per date."""
    lake = Lake.scratch(spark)
    markets_df = market_records(spark, data_dir)
    load_new_prices(lake, markets_df, until=start_of_day(_get_holdout_date(markets_df)))
    added_counts = load_new_prices(lake, markets_df)
    load_new_prices(lake, markets_df)
    return summarize_price_partitions(lake, added_counts)


def gold_stage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold tables without the last date, republish with it, and return the published coins."""
    lake = Lake.scratch(spark)
    markets_df = market_records(spark, data_dir)
    tickers_df = ticker_records(spark, data_dir)
    now = datetime.now(UTC)
    for dates, run_time in (
        (DateRange(last=_get_holdout_date(markets_df) - ONE_DAY), now - ONE_DAY),
        (ALL_DATES, now),
    ):
        lake.unified.replace(
            build_unified_from_raw(
                filter_by_poll_dates(markets_df, dates),
                filter_by_poll_dates(tickers_df, dates),
            )
        )
        run_gold(lake, run_time)
    return read_published_coins(lake)


def sentiment_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write market sentiment for all but the last date, upsert the last date twice, and return the history."""
    lake = Lake.scratch(spark)
    prices_df = clean_prices(market_records(spark, data_dir))
    holdout_date = _get_holdout_date(prices_df)
    for dates in (
        DateRange(last=holdout_date - ONE_DAY),
        DateRange(first=holdout_date),
        DateRange(first=holdout_date),
    ):
        upsert_sentiment_history(lake, prices=filter_by_poll_dates(prices_df, dates))
    return cast_totals_to_long(lake.sentiment_history.read())


def latest_prices_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listing into the latest prices table in three batches by arrival time, then replay the second."""
    lake = Lake.scratch(spark)
    batches = split_by_arrival_time(market_records(spark, data_dir), 3)
    for batch_df in (*batches, batches[1]):
        merge_latest_prices(lake, batch_df)
    return lake.latest_prices.read()


def coin_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each coin's symbol and name history from the earliest-arriving rows, then merge the rest."""
    lake = Lake.scratch(spark)
    for batch_id, batch_df in enumerate(
        split_by_arrival_time(market_records(spark, data_dir), 2)
    ):
        merge_identities(lake, batch_df, batch_id)
    return lake.identity_history.read()


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the earlier dates, then fail the last date's run after the prices step and resume; return table row counts."""
    lake = Lake.scratch(spark)
    holdout_date = _get_holdout_date(read_payloads(spark, data_dir, MARKETS), "run_at")

    def fail_after_prices(step: str) -> None:
        if step == "prices":
            raise _SimulatedFailure

    attempts = (
        (start_of_day(holdout_date), DateRange(last=holdout_date - ONE_DAY), None),
        (
            start_of_day(holdout_date + ONE_DAY),
            DateRange(first=holdout_date),
            fail_after_prices,
        ),
        (start_of_day(holdout_date + ONE_DAY), DateRange(first=holdout_date), None),
    )
    for run_time, dates, after_step in attempts:
        # A run that fails validation is not rolled back, and the next day's run continues from its output.
        with suppress(_SimulatedFailure, ValidationError):
            run_daily(lake, data_dir, run_time, dates, after_step=after_step)
    return count_table_rows(lake)
