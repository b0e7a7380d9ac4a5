"""Tests for the unified snapshot using small synthetic inputs."""

from __future__ import annotations

from datetime import date

import pytest

from coinassay.plans.silver import build_unified_from_raw
from tests.support import make_input_df, listing, ticker, to_sorted_tuples


@pytest.mark.parametrize(
    "halted_until", ["03-02 12:00", "03-04 23:59", "03-05 00:00", "04-30 00:00"]
)
def test_uses_latest_date_with_valid_quotes_regardless_of_halt_duration(
    spark, halted_until
):
    listings = [
        listing(1, "a", halted_until, 10.0),
        listing(2, "b", halted_until, 10.0),
    ]
    tickers = [
        ticker(1, "BUSDT", "03-01 23:59", 10),
        ticker(2, "AUSDT", "03-02 00:00", 9),
        ticker(3, "AUSDT", halted_until, 0),
    ]
    unified_df = build_unified_from_raw(
        make_input_df(spark, "market_records", listings),
        make_input_df(spark, "ticker_records", tickers),
    )
    result_df = unified_df.select("coin_id", "ticker_date", "price_diff_pct")
    assert to_sorted_tuples(result_df) == [
        ("a", date(2024, 3, 2), 10.0),
        ("b", None, None),
    ]


def test_keeps_coins_when_exchange_has_no_valid_prices(spark):
    listings_df = make_input_df(
        spark, "market_records", [listing(1, "a", "03-01 00:00")]
    )
    tickers_df = make_input_df(
        spark, "ticker_records", [ticker(1, "AUSDT", "03-01 00:00", "N/A")]
    )
    assert to_sorted_tuples(
        build_unified_from_raw(listings_df, tickers_df).select(
            "coin_id", "exchange_price_usd"
        )
    ) == [("a", None)]
