"""Synthetic test input tables with low-cardinality values, so ties and exact boundary cases are common.

The keys are skewed: one coin, one listing symbol and one pair each account for about a third of their table.
The dates span a month boundary and a daylight saving time transition.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

from tests.support import at

START = at("02-24 00:00")
DAYS = 19
SYMBOLS = [
    "aaa",
    "AAA",
    "bbb",
    "ccc",
    "ddd",
    "eee",
    "é币",
    "ccc ",
    "",
    None,
    *[f"s{n}" for n in range(20)],
]
PAIRS = {
    "AAAUSDT": ("AAA", "USDT"),
    "BBBUSDT": ("BBB", "USDT"),
    "CCCUSDT": ("CCC", "USDT"),
    "BBBAAA": ("BBB", "AAA"),
    "CCCAAA": ("CCC", "AAA"),
    "DDDBBB": ("DDD", "BBB"),
    "DDDCCC": ("DDD", "CCC"),
    "USDTEEE": ("USDT", "EEE"),
    "DDDFFF": ("DDD", "FFF"),
    "GGGHHH": ("GGG", "HHH"),
}
EDGE_CASE_PAIRS = [
    "aaaUSDT",
    "bbbusdt",
    "USDT",
    "CCCUSDTUSDT",
    "CCC USDT",
    "É币USDT",
    "DDDUSDT ",
    "S1USDT",
    "S2USDT",
]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]
INVALID_NUMERIC_STRINGS = [
    None,
    "",
    "N/A",
    "--",
    "12,50",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    "5\n",
]


def _random_timestamp(rng: random.Random) -> datetime:
    day = rng.choice([day for day in range(DAYS) if day != 5])
    seconds = rng.choice(
        [0, 0, 0, 20, 40, 60, 1800, 3600, 3600, 7200, 6 * 3600, 23 * 3600, 86400 - 1e-6]
    )
    return START + timedelta(days=day, seconds=seconds)


def _choose_with_edge_cases(rng: random.Random, typical_values: list, edge_cases: list):
    return rng.choice(typical_values if rng.random() < 0.85 else edge_cases)


def _simulate_delivery(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign record IDs and simulate late, duplicate and out-of-order delivery."""
    for record_id, row in zip(rng.sample(range(10**6), len(rows)), rows):
        delay = timedelta(days=_choose_with_edge_cases(rng, [0], [1, 3, 12]), seconds=1)
        row.update(
            record_id=record_id,
            landed_at=row["ingestion_timestamp"] + delay,
            source="made up",
        )
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 30
    return rng.sample(rows, len(rows))


def _generate_market_records(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1800):
        coin = 0 if rng.random() < 0.33 else rng.randrange(45)
        price_changes = {
            f"price_change_percentage_{period}": _choose_with_edge_cases(
                rng, [-7.25, -1.0, 0.0, -0.0, 0.5, 3.0], INVALID_NUMBERS
            )
            for period in ("24h", "1h_in_currency", "7d_in_currency")
        }
        symbol = "aaa" if coin % 4 == 1 else SYMBOLS[coin % len(SYMBOLS)]
        rows.append(
            {
                "id": f"coin-{coin}" if coin != 7 else "Ünï-\U0001f680",
                "symbol": symbol if rng.random() < 0.98 else rng.choice(SYMBOLS[:10]),
                "name": _choose_with_edge_cases(
                    rng, [f"Coin {coin}"], [None, 'A "new"\nname', f"coin {coin}"]
                ),
                "current_price": (
                    1.0
                    if coin == 3
                    else _choose_with_edge_cases(
                        rng, [8.0, 10.0, 10.1, 12.5], [0.0, -1.0, *INVALID_NUMBERS]
                    )
                ),
                "market_cap": _choose_with_edge_cases(
                    rng,
                    [1e9 * (coin // 3), 1e9 * coin + 0.75],
                    [-5.5, 2.0**63, 3e19, *INVALID_NUMBERS],
                ),
                "total_volume": _choose_with_edge_cases(
                    rng,
                    [100.0, 100.0, 150.5, 300.0, 900.0],
                    [0.0, -2.5, 1e19, *INVALID_NUMBERS],
                ),
                "circulating_supply": _choose_with_edge_cases(
                    rng, [1e6], INVALID_NUMBERS
                ),
                "ath": _choose_with_edge_cases(rng, [9.0, 10.0], INVALID_NUMBERS),
                "roi": _choose_with_edge_cases(
                    rng, [None], [{"times": 1.5, "currency": "usd", "percentage": None}]
                ),
                "ingestion_timestamp": _random_timestamp(rng),
                **price_changes,
            }
        )
    return _simulate_delivery(rng, rows)


def _generate_ticker_records(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1200):
        pair = (
            "AAAUSDT"
            if rng.random() < 0.33
            else _choose_with_edge_cases(rng, list(PAIRS), EDGE_CASE_PAIRS)
        )
        timestamp = _random_timestamp(rng)
        prices = ["8", "10.0", " 1e1 ", "+10.2", "12.50"]
        if pair in ("AAAUSDT", "CCCUSDT") and timestamp.day % 8 < 5:
            prices = ["10", "1.0E1"]
        is_halted = timestamp >= START + timedelta(days=DAYS - 1)
        rows.append(
            {
                "symbol": pair,
                "last_price": (
                    "0.000"
                    if is_halted
                    else _choose_with_edge_cases(
                        rng, prices, ["0", "-3", *INVALID_NUMERIC_STRINGS]
                    )
                ),
                "volume": _choose_with_edge_cases(
                    rng, ["5", ".5", "0"], INVALID_NUMERIC_STRINGS
                ),
                "price_change_percent": _choose_with_edge_cases(
                    rng, ["-1.5", "2."], INVALID_NUMERIC_STRINGS
                ),
                "high_price": _choose_with_edge_cases(
                    rng, ["11", "13", "9"], INVALID_NUMERIC_STRINGS
                ),
                "low_price": _choose_with_edge_cases(
                    rng, ["7", "9", "12", "0", "-3"], INVALID_NUMERIC_STRINGS
                ),
                "trade_count": _choose_with_edge_cases(rng, [0, 17, 2**40], [None]),
                "ingestion_timestamp": timestamp,
            }
        )
    return _simulate_delivery(rng, rows)


def _generate_payloads(rng: random.Random, make_body) -> list[dict]:
    """Generate payloads for three runs a day. All runs fail on day three, and the last run fails on day four."""
    rows = []
    for day in range(5):
        for seconds in (0, 3600, 86400 - 1e-6):
            for page in (1, 2, 2, 3):
                body = json.dumps(
                    make_body(),
                    indent=rng.choice([None, 1]),
                    ensure_ascii=rng.random() < 0.5,
                )
                # Deliberately malformed response bodies.
                malformed_bodies = [
                    None,
                    "",
                    " \n",
                    body[:-1],
                    body + " x",
                    body + body,
                    "<html>",
                    "null",
                    "7",
                    "[]",
                    "{}",
                ]
                run_failed = day == 2 or (day == 3 and seconds > 3600)
                rows.append(
                    {
                        "run_at": START + timedelta(days=day, seconds=seconds),
                        "page": page,
                        "http_status": (
                            503
                            if run_failed
                            else _choose_with_edge_cases(
                                rng, [200, 200, 299], [None, 199, 300, 429]
                            )
                        ),
                        "body": _choose_with_edge_cases(rng, [body], malformed_bodies),
                    }
                )
    return [
        row | {"payload_id": payload_id}
        for payload_id, row in zip(rng.sample(range(2**62), len(rows)), rows)
    ]


def _generate_page(rng: random.Random, make_record) -> list:
    def drop_random_fields(fields: dict) -> dict:
        return {name: value for name, value in fields.items() if rng.random() < 0.95}

    invalid_records = [
        None,
        7,
        '{"id": "in a string", "symbol": "AAAUSDT"}',
        [],
        [{"id": "nested"}],
        {},
    ]
    return [
        (
            drop_random_fields(make_record())
            if rng.random() < 0.97
            else rng.choice(invalid_records)
        )
        for _ in range(rng.randrange(25))
    ]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def make_numeric_value(*typical_values):
        return _choose_with_edge_cases(
            rng,
            [*typical_values, f" {typical_values[0]} "],
            [True, {"usd": 1}, [1], 0, -1, *INVALID_NUMERIC_STRINGS],
        )

    def make_coin() -> dict:
        return {
            "id": _choose_with_edge_cases(
                rng, [f"coin-{n}" for n in range(40)], [None, "Ünï-\U0001f680"]
            ),
            "ID": "not the id",
            "symbol": rng.choice(SYMBOLS[:10]),
            "name": rng.choice(["Coin", 'A "new"\nname', None]),
            "current_price": make_numeric_value(10, 12.5, 4.31e-05),
            "market_cap": make_numeric_value(
                5e9, *[10**9 * n for n in range(12)], 3e19
            ),
            "total_volume": make_numeric_value(100, 150.75),
            "price_change_percentage_24h": make_numeric_value(-1.5, 2),
            "ath": make_numeric_value(13),
            "roi": rng.choice(
                [None, {}, 5, {"times": make_numeric_value(1.5), "currency": "usd"}]
            ),
            "listing": rng.choice(
                [
                    {"tags": ["a"], "review": {"by": {"team": None}, "passed": True}},
                    {"tags": []},
                ]
            ),
            "listing.tags": [],
        }

    def make_ticker() -> dict:
        return {
            "symbol": _choose_with_edge_cases(
                rng, list(PAIRS), [None, *EDGE_CASE_PAIRS]
            ),
            **{
                name: _choose_with_edge_cases(
                    rng, ["10.00", " 9 ", "0"], INVALID_NUMERIC_STRINGS
                )
                for name in ("lastPrice", "volume")
            },
            **{
                name: _choose_with_edge_cases(
                    rng, ["11", "9", "0"], INVALID_NUMERIC_STRINGS
                )
                for name in ("highPrice", "lowPrice")
            },
            "count": rng.choice([17, "18", " 19 ", 2**53 + 1, 2**70, 1.5, "n/a", None]),
        }

    def make_global_summary() -> dict:
        amounts = [
            {"usd": make_numeric_value(2.5e12), "USD": 1, "e.u": make_numeric_value(7)},
            {},
            None,
            5,
            [1],
        ]
        data = {
            "total_market_cap": _choose_with_edge_cases(rng, amounts[:1], amounts),
            "total_volume": rng.choice(amounts),
            "market_cap_percentage": {"btc": make_numeric_value(51.5), "ETH": 3},
            "active_cryptocurrencies": make_numeric_value(17000),
        }
        return {"data": _choose_with_edge_cases(rng, [data], [None, "none"])}

    trading_pairs = [
        {
            "symbol": symbol,
            "base_asset": base,
            "quote_asset": quote,
            "pair_status": "TRADING",
        }
        for symbol, (base, quote) in PAIRS.items()
    ]
    return {
        "market_records": _generate_market_records(rng),
        "ticker_records": _generate_ticker_records(rng),
        "market_payloads": _generate_payloads(
            rng, lambda: _generate_page(rng, make_coin)
        ),
        "ticker_payloads": _generate_payloads(
            rng, lambda: _generate_page(rng, make_ticker)
        ),
        "global_payloads": _generate_payloads(rng, make_global_summary),
        "exchange_pairs": [
            *trading_pairs,
            {
                "symbol": "S1USDT",
                "base_asset": "S1",
                "quote_asset": "USDT",
                "pair_status": "CLOSED",
            },
            {
                "symbol": "ZZZUSDT",
                "base_asset": "ZZZ",
                "quote_asset": "USDT",
                "pair_status": "TRADING",
            },
        ],
        "watched_pairs": [
            {"symbol": symbol, "added_at": START}
            for symbol in ("AAAUSDT", "AAAUSDT", "BBBAAA", "cccusdt", None)
        ],
    }
