"""Tests for the daily pipeline across multiple days, reruns and failures, using synthetic API responses."""

from __future__ import annotations

from datetime import date

import pytest

from coinassay.functions.times import DateRange
from coinassay.plans.daily import run_daily, get_run_status
from coinassay.plans.silver import run_silver
from coinassay.plans.validation import (
    ValidationError,
    validate_gold_tables,
    build_validation_report,
)
from coinassay.storage.lake import Lake
from coinassay.storage.runs import RunInProgress, exclusive_run
from tests.support import (
    at,
    get_file_mtimes,
    payload,
    records,
    to_sorted_tuples,
    write_inputs,
)

FIRST = DateRange(last=date(2024, 3, 1))
SECOND = DateRange(first=date(2024, 3, 2))


def make_coin(coin_id, price, market_cap, change_pct=None):
    metrics = {
        "current_price": price,
        "market_cap": market_cap,
        "price_change_percentage_24h": change_pct,
    }
    return {"id": coin_id, "symbol": coin_id, **metrics}


def make_ticker(symbol, price, low="8"):
    return {
        "symbol": symbol,
        "lastPrice": price,
        "highPrice": "12",
        "lowPrice": low,
        "count": 5,
    }


@pytest.fixture
def landing(spark, tmp_path):
    """Two days of payloads. On day two, one coin is missing, one appears three times and the exchange returns 503."""
    return write_inputs(
        tmp_path / "landing",
        market_payloads=[
            payload(
                1,
                "03-01 00:05",
                [
                    make_coin("a", 10, 2e12, 1),
                    make_coin("b", 5, 1e12, -3),
                    make_coin("dead", 0, 9e12),
                ],
            ),
            payload(
                3,
                "03-02 00:05",
                [
                    make_coin("a", 19, 3e12),
                    make_coin("a", 20, 3e12),
                    make_coin(None, 1, 4e12),
                ],
            ),
            payload(
                2,
                "03-02 00:05",
                [
                    make_coin("c", 1, None),
                    make_coin("c2", 1, 1e12),
                    make_coin("a", 18, 3e12),
                ],
            ),
        ],
        ticker_payloads=[
            payload(
                1,
                "03-01 00:05",
                [
                    make_ticker("AUSDT", "9"),
                    make_ticker("BUSDT", "5", low="0"),
                    make_ticker("AEUR", "7"),
                ],
            ),
            payload(2, "03-02 00:05", "Service unavailable", 503),
        ],
        global_payloads=[payload(1, "03-01 00:05", {"data": {}})],
    )


def collect_lake_tables(lake: Lake) -> list:
    gold_tables = [lake.top_coins, lake.market_sentiment, lake.volatility_ranking]
    return [
        to_sorted_tuples(table.read())
        for table in (
            *lake.bronze.values(),
            lake.prices,
            lake.tickers,
            lake.unified,
            *gold_tables,
        )
    ]


def test_resumed_run_matches_uninterrupted_run(spark, lake, landing, tmp_path):
    run_daily(lake, landing, at("03-01 01:00"), FIRST)
    published_rows = to_sorted_tuples(lake.top_coins.read())
    initial_mtimes = get_file_mtimes(lake.root)

    def interrupt_after_prices(step):
        if step == "prices":
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        run_daily(
            lake, landing, at("03-02 01:00"), SECOND, after_step=interrupt_after_prices
        )
    assert get_run_status(lake, at("03-02 01:00")) == "unfinished"
    assert to_sorted_tuples(lake.top_coins.read()) == published_rows

    steps = []
    run_daily(lake, landing, at("03-02 01:00"), SECOND, after_step=steps.append)
    assert steps == ["tickers", "unified", "gold"]
    assert get_run_status(lake, at("03-02 01:00")) == "complete"
    assert initial_mtimes.items() <= get_file_mtimes(lake.root).items()

    # Deduplication keeps the last record in the payload with the highest ID; the quote is from the previous day.
    unified_df = lake.unified.read().select("coin_id", "price_usd", "ticker_date")
    assert to_sorted_tuples(unified_df) == [
        ("a", 20.0, date(2024, 3, 1)),
        ("c", 1.0, None),
        ("c2", 1.0, None),
    ]
    full_load_lake = Lake(spark, str(tmp_path / "at once"))
    run_daily(full_load_lake, landing, at("03-02 01:00"))
    resumed = collect_lake_tables(lake)
    expected = collect_lake_tables(full_load_lake)
    assert resumed.pop(7)[1:] == expected.pop(7)
    assert resumed == expected


def test_empty_or_stale_gold_tables_fail_validation(lake, landing):
    with pytest.raises(ValidationError, match="top_coins"):
        run_daily(lake, landing, at("02-01 01:00"), DateRange(last=date(2024, 2, 1)))
    assert get_run_status(lake, at("02-01 01:00")) == "rejected"
    assert to_sorted_tuples(
        build_validation_report(lake).select("row_count", "passed")
    ) == [(0, False), (0, False), (1, False)]
    with pytest.raises(ValidationError, match="is from 2024-03-02"):
        run_daily(lake, landing, at("03-03 01:00"), SECOND, require_fresh=True)
    with pytest.raises(ValidationError, match="No data in volatility_ranking of"):
        validate_gold_tables(lake)


def test_concurrent_run_is_rejected(lake, landing):
    with exclusive_run(lake), pytest.raises(RunInProgress):
        run_daily(lake, landing, at("03-01 01:00"))
    assert not get_file_mtimes(lake.root)


def test_rerun_without_valid_prices_clears_silver_partition(lake, landing, tmp_path):
    run_daily(lake, landing, at("03-02 01:00"))
    zero_price_landing = write_inputs(
        tmp_path / "halted",
        market_payloads=[payload(9, "03-02 09:00", [make_coin("a", 0, 1)])],
    )
    run_daily(lake, zero_price_landing, at("03-02 10:00"))
    assert to_sorted_tuples(lake.unified.read().select("coin_id", "date")) == [
        ("a", date(2024, 3, 1)),
        ("b", date(2024, 3, 1)),
    ]
    assert run_silver(lake, SECOND) == {"prices": 0, "tickers": 0, "unified": 2}
