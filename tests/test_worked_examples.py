"""Test jobs on small synthetic datasets, with expected values calculated by hand from each job's requirements."""

from __future__ import annotations

from datetime import date

import pytest

from coinassay.catalog import JOBS
from coinassay.functions.times import DateRange
from coinassay.plans.bronze import history_to_bronze
from coinassay.plans.silver import reprocess_tickers
from coinassay.quality.payloads import check_listing_pages
from coinassay.sources.feeds import CHANGE_FIELDS, TICKERS, ListingRequest
from coinassay.storage import schemas
from tests.support import (
    at,
    get_file_mtimes,
    make_df,
    make_input_df,
    listing,
    payload,
    ticker,
    to_sorted_tuples,
    write_inputs,
)

MARCH = {day: date(2024, 3, day) for day in range(1, 10)}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, **tables):
        rows = to_sorted_tuples(JOBS[name](spark, write_inputs(tmp_path, **tables)))
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_job


def make_numbered_records(factory, *rows):
    """Build sequentially numbered records from argument tuples, each optionally ending in a dict of extra columns."""
    return [
        (
            factory(n, *row[:-1], **row[-1])
            if isinstance(row[-1], dict)
            else factory(n, *row)
        )
        for n, row in enumerate(rows)
    ]


def test_reassigned_symbol_has_two_periods_and_only_price_mismatches_are_false_matches(
    run,
):
    closes = [
        ("old", 1, 10),
        ("old", 2, 10),
        ("new", 3, 2),
        ("new", 4, 2),
        ("squatter", 4, 70),
        ("new", 5, 9),
    ]
    markets = make_numbered_records(
        listing,
        *[
            (coin, f"03-0{day} 00:00", price, {"symbol": "x"})
            for coin, day, price in closes
        ],
    )
    tickers = make_numbered_records(
        ticker,
        *[
            ("XUSDT", f"03-0{day} 00:00", price)
            for day, price in enumerate([10, 10, 2, 2, 2], 1)
        ],
    )
    assert run(
        "ticker_coin_resolution", market_records=markets, ticker_records=tickers
    ) == [
        ("X", None, MARCH[5], MARCH[5], 1, 0, 1),
        ("X", "new", MARCH[3], MARCH[4], 2, 0, 1),
        ("X", "old", MARCH[1], MARCH[2], 2, 0, 0),
    ]


def test_rerun_without_usd_pairs_overwrites_nothing_and_missing_pages_are_counted(run):
    pages = [
        payload(1, "03-01 00:00", None, 503),
        payload(2, "03-01 00:00", [{"symbol": "AUSDT"}, {"symbol": "BUSDT"}]),
        payload(3, "03-01 00:00", "<html>") | {"page": 4},
        payload(4, "03-01 09:00", [{"symbol": "AEUR"}]),
    ]
    assert run("feed_run_completeness", ticker_payloads=pages) == [
        ("tickers", at("03-01 00:00"), 2, 1, 2, 1, 2, True, 100),
        ("tickers", at("03-01 09:00"), 1, 0, 3, 0, 1, False, 50),
    ]


def test_churn_skips_feed_outage_day(run):
    days_by_coin = {"a": (1, 2, 4), "b": (1, 4), "c": (2,)}
    markets = make_numbered_records(
        listing,
        *[
            (coin, f"03-0{day} 00:00")
            for coin in days_by_coin
            for day in days_by_coin[coin]
        ],
    )
    expected = [(MARCH[1], 2, 2, 0, 0), (MARCH[2], 2, 1, 0, 1), (MARCH[4], 2, 0, 1, 1)]
    assert run("listing_churn_daily", market_records=markets) == expected


def test_volume_share_uses_coin_with_closest_price(run):
    markets = [
        listing(1, "near", "03-01 00:00", 2.1, symbol="x", total_volume=400.0),
        listing(2, "far", "03-01 00:00", 90.0, symbol="x", total_volume=9e9),
    ]
    tickers = [ticker(1, "XUSDT", "03-01 00:00", 2, volume="50")]
    actual = run(
        "exchange_volume_share", market_records=markets, ticker_records=tickers
    )
    assert actual == [(MARCH[1], "X", "near", 400, 100, 25)]


def test_landing_delay_uses_calendar_days_and_deduplicates_redeliveries(run):
    landing_times = ["03-01 23:59", "03-02 00:00", "03-02 23:00", "03-04 00:00"]
    markets = make_numbered_records(
        listing, *[("a", "03-01 23:59", {"landed_at": at(ts)}) for ts in landing_times]
    )
    expected = [
        ("markets", 0, 1, 1, 25),
        ("markets", 1, 2, 1, 75),
        ("markets", 3, 1, 1, 100),
    ]
    assert (
        run("landing_delay_profile", market_records=markets + markets[:1]) == expected
    )


def test_reported_changes_are_checked_only_between_closes_about_a_day_apart(run):
    reported = {
        "right": ("01:00", 10.5),
        "wrong": ("00:00", -3.0),
        "silent": ("00:00", None),
        "far": ("01:01", -3.0),
    }
    second_day_rows = [
        (coin, f"03-02 {ts}", 110.0, {CHANGE_FIELDS["24h"]: change})
        for coin, (ts, change) in reported.items()
    ]
    markets = make_numbered_records(
        listing, *[(coin, "03-01 00:00", 100.0) for coin in reported], *second_day_rows
    )
    assert run("reported_change_audit", market_records=markets) == [
        (MARCH[2], 2, 1, 1, 1, 1)
    ]


def test_late_arriving_records_restate_day_with_new_coins_and_later_closes(run):
    late_arrival = {"landed_at": at("03-02 00:00")}
    markets = [
        listing(
            1, "a", "03-01 00:00", market_cap=10.0, price_change_percentage_24h=1.0
        ),
        listing(
            2,
            "a",
            "03-01 09:00",
            market_cap=8.0,
            price_change_percentage_24h=-1.0,
            **late_arrival,
        ),
        listing(
            3,
            "b",
            "03-01 00:00",
            market_cap=5.0,
            price_change_percentage_24h=1.0,
            **late_arrival,
        ),
    ]
    assert run("sentiment_restatements", market_records=markets) == [
        (MARCH[1], 1, 10, 100, 2, 13, 50, 1)
    ]


def test_max_drawdown_breaks_ties_by_earliest_trough_and_peak_and_recovers_at_peak_price(
    run,
):
    polls = [
        ("AUSDT", f"03-01 0{hour}:00", price)
        for hour, price in enumerate([8, 8, 4, 8, 16, 8])
    ]
    tickers = make_numbered_records(
        ticker, *polls, ("BUSDT", "03-01 00:00", 1), ("BUSDT", "03-01 01:00", 1)
    )
    assert run("max_drawdown", ticker_records=tickers) == [
        ("A", 50, 8, at("03-01 00:00"), at("03-01 02:00"), at("03-01 03:00")),
        ("B", 0, None, None, None, None),
    ]


def test_nearest_quote_has_one_hour_tolerance_and_breaks_ties_by_earlier_quote_then_correction(
    run,
):
    markets = make_numbered_records(
        listing, ("a", "03-01 12:00", 10.0), ("a", "03-01 14:00:00.000001", 10.0)
    )
    tickers = make_numbered_records(
        ticker,
        ("AUSDT", "03-01 11:00", 7),
        ("AUSDT", "03-01 11:00", 9),
        ("AUSDT", "03-01 13:00", 5),
    )
    assert run(
        "nearest_quote_comparison", market_records=markets, ticker_records=tickers
    ) == [
        (0, "a", at("03-01 12:00"), 10, 1, at("03-01 11:00"), 9, 10),
        (1, "a", at("03-01 14:00:00.000001"), 10, None, None, None, None),
    ]


def test_time_weighted_price_forward_fills_up_to_one_day_and_splits_at_midnight(run):
    tickers = make_numbered_records(
        ticker,
        ("AUSDT", "03-01 18:00", 99),
        ("AUSDT", "03-01 18:00", 4),
        ("AUSDT", "03-02 06:00", 8),
    )
    expected = [
        ("A", MARCH[1], 21_600, 4),
        ("A", MARCH[2], 86_400, 7),
        ("A", MARCH[3], 21_600, 8),
    ]
    assert run("time_weighted_price", ticker_records=tickers) == expected


def test_rank_moves_include_all_ties_at_cutoff_and_report_overall_rank_on_exit(
    run, at_any_size
):
    caps = {f"top{n}": (100 + n, 100 + n) for n in range(19)} | {
        "x": (50, 1),
        "y": (9, 50.9),
        "z": (None, 50.1),
    }
    rows = [
        (coin, f"03-0{day} 00:00", {"market_cap": cap})
        for coin in caps
        for day, cap in zip((1, 3), caps[coin])
    ]
    moves = run(
        "top_coins_rank_moves", market_records=make_numbered_records(listing, *rows)
    )
    assert len(moves) == 20 + 22 and [move for move in moves if len(move[1]) == 1] == [
        (MARCH[1], "x", 20, None, "entered"),
        (MARCH[3], "x", 22, 20, "left"),
        (MARCH[3], "y", 20, 21, "entered"),
        (MARCH[3], "z", 20, None, "entered"),
    ]


def test_discrepancy_episode_spans_missing_hour_and_ends_at_exactly_one_percent_or_sign_change(
    run,
):
    prices = {0: 98, 2: 95, 3: 99, 4: 97, 5: 103, 6: 102}
    markets = make_numbered_records(
        listing, *[("a", f"03-01 0{hour}:00", 100.0) for hour in range(7)]
    )
    tickers = make_numbered_records(
        ticker,
        *[("AUSDT", f"03-01 0{hour}:59", price) for hour, price in prices.items()],
    )
    assert run(
        "discrepancy_episodes", market_records=markets, ticker_records=tickers
    ) == [
        ("a", at("03-01 00:00"), at("03-01 02:00"), 2, 5),
        ("a", at("03-01 05:00"), at("03-01 06:00"), 2, -3),
    ]


def test_close_uses_latest_exchange_rate_as_of_poll_time_regardless_of_age(run):
    reports = [
        ("03-01 06:00", {"usd": 4, "eur": 1}),
        ("03-01 06:00", {"usd": 4, "eur": "2"}),
    ]
    reports.append(("03-02 00:00", {"x": 1}))
    summaries = make_numbered_records(
        payload,
        *[(ts, {"data": {"total_market_cap": caps}}, 200) for ts, caps in reports],
    )
    polls = [
        ("a", "03-01 05:59", 8.0),
        ("b", "03-01 06:00", 8.0),
        ("c", "03-09 00:00", 6.0, {"market_cap": 10.0}),
    ]
    actual = run(
        "listing_in_currencies",
        market_records=make_numbered_records(listing, *polls),
        global_payloads=summaries,
    )
    assert len(actual) == 6 and [row for row in actual if row[2] == "eur"] == [
        ("a", MARCH[1], "eur", None, None, None, None, None),
        ("b", MARCH[1], "eur", 0.5, at("03-01 06:00"), 4, None, None),
        ("c", MARCH[9], "eur", 0.5, at("03-01 06:00"), 3, 5, None),
    ]


def test_listing_pages_are_validated_against_request(spark):
    null_changes = dict.fromkeys(CHANGE_FIELDS.values())
    bodies = [
        [
            null_changes | {"market_cap": 5},
            7,
            {"market_cap": "5", CHANGE_FIELDS["1h"]: "0.5"},
        ],
        [null_changes | {"market_cap": 5}, {"market_cap": "N/A"}, {"market_cap": 6}],
        [{CHANGE_FIELDS["24h"]: 1}],
        [],
        {"error": "busy"},
    ]
    pages_df = make_input_df(
        spark,
        "market_payloads",
        [payload(n, "03-01 00:00", body) for n, body in enumerate(bodies)],
    )
    assert to_sorted_tuples(check_listing_pages(pages_df).drop("run_at", "page")) == [
        (0, 2, 0, 1, 2, 2, False, True),
        (1, 3, 1, 3, 3, 3, False, False),
        (2, 1, 0, 1, 0, 1, True, False),
        (3, 0, 0, 0, 0, 0, False, True),
    ]
    custom_checks_df = check_listing_pages(
        pages_df,
        ListingRequest(order="market_cap_asc", page_size=1, change_spans=("24h",)),
    )
    assert to_sorted_tuples(
        custom_checks_df.select("payload_id", "order_breaks", "conforms")
    )[:3] == [(0, 0, 0), (1, 0, 0), (2, 0, 1)]


def test_lineage_identifies_selected_source_record_with_raw_values(run):
    coin = {"id": "a", "symbol": "x", "current_price": 1, "market_cap": 5}
    market_payloads = [
        payload(1, "03-01 00:00", [coin]),
        payload(2, "03-01 09:00", [coin, None, coin, {"id": "b", "current_price": 1}])
        | {"page": 3},
    ]
    ticker_payloads = [
        payload(
            9,
            "02-28 00:00",
            [
                {"symbol": "xUSDT", "lastPrice": "1"},
                {"symbol": "XUSDT", "lastPrice": "0"},
            ],
        )
    ]
    assert run(
        "gold_row_lineage",
        market_payloads=market_payloads,
        ticker_payloads=ticker_payloads,
    ) == [
        ("market_sentiment", "a", "markets", 2, at("03-01 09:00"), 3, 3, "x"),
        ("market_sentiment", "b", "markets", 2, at("03-01 09:00"), 3, 4, None),
        ("top_coins", "a", "markets", 2, at("03-01 09:00"), 3, 3, "x"),
        ("top_coins", "a", "tickers", 9, at("02-28 00:00"), 1, 1, "xUSDT"),
    ]


def test_ingest_preserves_json_strings_and_normalizes_json_numbers(run):
    body = '[{"symbol": "A", "lastPrice": "0.04310000", "volume": 0.04310000}]'
    watched_pairs = [{"symbol": "A", "added_at": at("03-01 00:00")}]
    actual = run(
        "watched_pairs_ingest",
        ticker_payloads=[payload(1, "03-01 00:00", body)],
        watched_pairs=watched_pairs,
    )
    assert actual == [(1, "A", "0.04310000", "0.0431", at("03-01 00:00"))]


def test_reprocessing_date_range_leaves_other_partitions_unchanged(spark, lake):
    polls = [(1, 0.0), (1, 5.0), (2, 0.0), (2, 5.0), (3, 0.0)]
    raw_records = make_numbered_records(
        ticker, *[("AUSDT", f"03-0{day} 00:00", price) for day, price in polls]
    )
    lake.bronze["tickers"].replace(
        history_to_bronze(make_input_df(spark, "ticker_records", raw_records), TICKERS)
    )
    unfiltered_rows = [
        {"date": MARCH[day], "exchange_price_usd": price} for day, price in polls
    ]
    lake.tickers.replace(make_df(spark, schemas.TICKERS, unfiltered_rows))
    mtimes_before = get_file_mtimes(f"{lake.tickers.path}/date={MARCH[1]}")
    report = to_sorted_tuples(reprocess_tickers(lake, DateRange(first=MARCH[2])))
    assert report == [
        (MARCH[1], False, 2, 2, 1),
        (MARCH[2], True, 2, 1, 0),
        (MARCH[3], True, 1, 0, 0),
    ]
    assert get_file_mtimes(f"{lake.tickers.path}/date={MARCH[1]}") == mtimes_before
