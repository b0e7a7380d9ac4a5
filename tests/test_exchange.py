"""Tests for conversion routes and arbitrage cycles on small synthetic exchanges, checked by exhaustive search."""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import cache

import pytest

from coinassay.analytics.exchange import find_conversion_routes, find_arbitrage_cycles
from tests.support import at, make_df, make_input_df, records, ticker

FEE = 0.001


def make_exchange_dfs(spark, snapshots: dict[int, dict[tuple[str, str], float]]):
    pairs = sorted({pair for prices in snapshots.values() for pair in prices})
    polls = [
        (hour, pair, price)
        for hour, prices in snapshots.items()
        for pair, price in prices.items()
    ]
    ticker_rows = [
        ticker(n, "/".join(pair), f"03-01 {hour:02}:10", price)
        for n, (hour, pair, price) in enumerate(polls)
    ]
    pair_rows = [("/".join(pair), *pair, "TRADING") for pair in pairs]
    schema = "symbol string, base_asset string, quote_asset string, pair_status string"
    return make_input_df(spark, "ticker_records", ticker_rows), make_df(
        spark, schema, pair_rows
    )


def find_profitable_cycles(
    prices: dict[tuple[str, str], float],
) -> dict[tuple[str, str], float]:
    trades = [
        (base, quote, f"{base}/{quote}", price)
        for (base, quote), price in prices.items()
    ]
    trades += [(quote, base, symbol, 1 / rate) for base, quote, symbol, rate in trades]
    profit_by_cycle = {}

    def extend_path(assets, symbols, amount):
        for source, target, symbol, rate in trades:
            if source == assets[-1]:
                net_amount = amount * rate * (1 - FEE)
                if target == assets[0] and net_amount > 1:
                    profit_by_cycle[
                        ">".join([*assets, target]), ",".join([*symbols, symbol])
                    ] = (net_amount - 1) * 100
                elif target > assets[0] and target not in assets:
                    extend_path([*assets, target], [*symbols, symbol], net_amount)

    for start in {source for source, *_ in trades}:
        extend_path([start], [], 1.0)
    return profit_by_cycle


def is_cycle_expected(
    prices: dict[tuple[str, str], float], route: str, symbols: str
) -> bool:
    """Return whether the cycle survives best-path pruning, checked against all simple paths from its origin."""
    trades = [
        (base, quote, f"{base}/{quote}", price)
        for (base, quote), price in prices.items()
    ]
    trades += [(quote, base, symbol, 1 / rate) for base, quote, symbol, rate in trades]
    while 1 in (degree := Counter(source for source, *_ in trades)).values():
        trades = [
            trade for trade in trades if min(degree[trade[0]], degree[trade[1]]) > 1
        ]
    rank = {asset: (count, asset) for asset, count in degree.items()}
    origin = max(route.split(">"), key=rank.get)
    paths = [((), (origin,), 1.0)]
    for path, assets, amount in paths:
        for source, target, symbol, rate in trades:
            if (
                source == assets[-1]
                and target not in assets
                and rank[target] < rank[origin]
            ):
                paths.append(
                    ((*path, symbol), (*assets, target), amount * rate * (1 - FEE))
                )
    path_results = {path: (assets[-1], amount) for path, assets, amount in paths}

    @cache
    def is_best_path(path: tuple[str, ...]) -> bool:
        end, amount = path_results[path]
        better_paths = [
            other
            for other, (other_end, other_amount) in path_results.items()
            if other_end == end and other_amount > amount
        ]
        is_dominated = len(path) > 1 and any(
            len(other) <= len(path) and is_best_path(other[:-1])
            for other in better_paths
        )
        return len(path) <= 1 or (is_best_path(path[:-1]) and not is_dominated)

    origin_index, path = route.split(">").index(origin), symbols.split(",")
    return is_best_path((*path[origin_index:], *path[:origin_index])[:-2])


@pytest.fixture
def snapshots():
    rng = random.Random(8)
    fair_values = {asset: math.exp(rng.uniform(-5, 5)) for asset in "ABCDEFG"}
    return {
        hour: {
            (base, quote): fair_values[base]
            / fair_values[quote]
            * (1 + rng.gauss(0, 0.0012))
            for base, quote in (rng.sample(list(fair_values), 2) for _ in range(10))
        }
        for hour in range(24)
    }


def test_cycles_match_pruning_rule_and_cover_all_profitable_snapshots(
    spark, at_any_size, snapshots
):
    actual = records(find_arbitrage_cycles(*make_exchange_dfs(spark, snapshots)))
    cycles_by_hour = {
        at(f"03-01 {hour:02}:00"): find_profitable_cycles(prices)
        for hour, prices in snapshots.items()
    }
    assert 3 < sum(map(bool, cycles_by_hour.values())) < 21
    assert {row["hour_start"] for row in actual} == {
        hour for hour, cycles in cycles_by_hour.items() if cycles
    }
    assert len(
        {(row["hour_start"], row["route"], row["pairs"]) for row in actual}
    ) == len(actual)
    assert {(row["hour_start"], row["route"], row["pairs"]) for row in actual} == {
        (hour, *cycle)
        for hour, cycles in cycles_by_hour.items()
        for cycle in cycles
        if is_cycle_expected(snapshots[hour.hour], *cycle)
    }
    for row in actual:
        assert row["profit_pct"] == pytest.approx(
            cycles_by_hour[row["hour_start"]][row["route"], row["pairs"]], rel=1e-6
        )


def test_finds_all_profitable_triangles_and_flags_those_with_bad_quotes(spark):
    rng = random.Random(3)
    prices = {
        (base, quote): 1 + rng.gauss(0, 0.01)
        for base in "ABCDEF"
        for quote in "ABCDEF"
        if base < quote
    }
    prices["A", "B"] = 10.0
    actual = records(find_arbitrage_cycles(*make_exchange_dfs(spark, {0: prices})))
    triangles = {
        cycle for cycle in find_profitable_cycles(prices) if cycle[0].count(">") == 3
    }
    assert {
        (row["route"], row["pairs"]) for row in actual if row["trades"] == 3
    } == triangles and len(triangles) > 12
    assert all(row["is_plausible"] == ("A/B" not in row["pairs"]) for row in actual)


def test_finds_long_chordless_cycle_in_graph_with_dead_ends(spark):
    ring = "ABCDEFGHI"
    prices = {(base, quote): 1.002 for base, quote in zip(ring, ring[1:] + "A")} | {
        ("X", "A"): 3.0,
        ("Y", "X"): 9.0,
    }
    (cycle,) = records(find_arbitrage_cycles(*make_exchange_dfs(spark, {0: prices})))
    assert (cycle["route"], cycle["trades"]) == (">".join(ring + "A"), 9)


def test_conversion_routes_have_no_hop_limit(spark):
    chain = ["USDT", *(f"C{hops:02}" for hops in range(1, 13))]
    prices = {(base, quote): 2.0 for quote, base in zip(chain, chain[1:])}
    routes = records(find_conversion_routes(*make_exchange_dfs(spark, {0: prices})))
    assert {row["asset"]: (row["hops"], row["price_usdt"]) for row in routes} == {
        asset: (hops, 2.0**hops) for hops, asset in enumerate(chain)
    }
