"""Exchange graph analytics, with assets as nodes and pairs as edges. Most pairs involve one of a few hub assets."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    count,
    element_at,
    explode,
    expm1,
    inline,
    left,
    length,
    lit,
    ln,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from coinassay.functions.market import DOLLAR_ASSET
from coinassay.functions.numbers import percent
from coinassay.operators.cycles import find_positive_cycles
from coinassay.operators.frames import get_latest_values, union_all
from coinassay.operators.skew import (
    detect_hot_keys,
    detect_hot_keys_by_grouping,
    skew_join,
)
from coinassay.records import select_quotes
from coinassay.session import materialize, drop_materialized
from coinassay.sources.inputs import read_input, ticker_records


def get_latest_pair_prices(tickers: DataFrame, *period_cols: str) -> DataFrame:
    """Return each pair's latest ``price``, keyed by its exact ``symbol``, overall or per period."""
    renames = {"pair": "symbol", "exchange_price_usd": "price"}
    quotes = (
        select_quotes(tickers, "pair", *period_cols)
        .drop("symbol")
        .withColumnsRenamed(renames)
    )
    return get_latest_values(quotes, ["symbol", *period_cols])


def _filter_trading_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter(col("pair_status") == "TRADING").drop("pair_status")


def _explode_directed_edges() -> Column:
    """Explode a pair into two directed edges from ``asset`` to ``neighbour``, one in each direction."""
    directions = (
        ("base_asset", "quote_asset", True),
        ("quote_asset", "base_asset", False),
    )
    edges = [
        struct(
            col(src).alias("asset"),
            col(dst).alias("neighbour"),
            lit(is_base).alias("is_base"),
        )
        for src, dst, is_base in directions
    ]
    return inline(array(*edges))


def find_triangular_discrepancies(
    tickers: DataFrame, pairs: DataFrame, threshold_pct: float = 0.5
) -> DataFrame:
    """Find hourly cross-pair prices that deviate from the USDT-implied cross rate by more than the threshold."""
    prices, stats = materialize(get_latest_pair_prices(tickers, "hour_start"))
    cross_pairs = pairs.filter(
        (col("base_asset") != DOLLAR_ASSET) & (col("quote_asset") != DOLLAR_ASSET)
    )
    direct_prices = prices.withColumnRenamed("price", "direct_price").join(
        cross_pairs, "symbol"
    )
    join_keys_by_side = {
        side: [f"{side}_asset", "hour_start"] for side in ("base", "quote")
    }
    usdt_prices = prices.filter(col("symbol").endswith(DOLLAR_ASSET)).select(
        left("symbol", length("symbol") - len(DOLLAR_ASSET)), "hour_start", "price"
    )
    legs = direct_prices
    for (side, join_keys), hot_keys in zip(
        join_keys_by_side.items(),
        detect_hot_keys_by_grouping(
            direct_prices, *join_keys_by_side.values(), size=stats["rows"]
        ),
    ):
        leg = usdt_prices.toDF(*join_keys, f"{side}_price")
        legs = skew_join(
            legs,
            leg,
            join_keys,
            ["symbol"],
            "inner",
            hot=hot_keys,
            table_rows=stats["rows"],
        )
    implied_price = col("base_price") / col("quote_price")
    return legs.select(
        "symbol",
        "hour_start",
        "base_asset",
        "quote_asset",
        "direct_price",
        implied_price.alias("implied_price"),
        percent(col("direct_price") - implied_price, "direct_price").alias("gap_pct"),
    ).filter(F.abs("gap_pct") > threshold_pct)


def find_conversion_routes(tickers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Find each asset's shortest route to USDT, returning its hop count, first pair and implied price.

    Runs a breadth-first search from USDT, materializing one level per hop until the frontier is empty.
    """
    priced_pairs = _filter_trading_pairs(pairs).join(
        get_latest_pair_prices(tickers), "symbol"
    )
    edges, stats = materialize(
        priced_pairs.select("symbol", "price", _explode_directed_edges())
    )
    hot_keys = detect_hot_keys(edges, ["neighbour"], stats["rows"])
    root = pairs.sparkSession.range(1).select(
        lit(DOLLAR_ASSET).alias("asset"),
        lit(0).alias("hops"),
        lit(None).cast("string").alias("via_symbol"),
        lit(1.0).alias("price_usdt"),
    )
    neighbour_price = col("price_usdt")
    pair_price = col("price")
    levels, frontier_size = [root], 1
    while frontier_size:
        hops = len(levels)
        frontier = levels[-1].select(col("asset").alias("neighbour"), "price_usdt")
        new_routes = skew_join(
            edges,
            frontier,
            ["neighbour"],
            ["symbol"],
            "inner",
            hot=hot_keys,
            table_rows=frontier_size,
        ).select(
            "asset",
            lit(hops),
            "symbol",
            when(col("is_base"), neighbour_price * pair_price).otherwise(
                neighbour_price / pair_price
            ),
        )
        # Edges are bidirectional, so any already visited neighbour is in one of the last two levels.
        candidates = union_all(levels[-2:]).union(new_routes)
        best_routes = candidates.groupBy("asset").agg(
            F.min(struct("hops", "via_symbol", "price_usdt")).alias("best")
        )
        level, stats = materialize(
            best_routes.select("asset", "best.*").filter(col("hops") == hops)
        )
        levels.append(level)
        frontier_size = stats["rows"]
    assets = pairs.select(
        explode(array("base_asset", "quote_asset")).alias("asset")
    ).distinct()
    return assets.join(union_all(levels), "asset", "left")


def _prune_leaf_assets(pairs: DataFrame) -> DataFrame:
    """Iteratively remove pairs with a leaf (degree-1) asset, since they cannot be part of a cycle."""
    previous_count = None
    while True:
        endpoints = pairs.select(
            "symbol", explode(array("base_asset", "quote_asset")).alias("asset")
        )
        degrees = endpoints.groupBy("asset").agg(
            count("*").alias("pairs"), F.min("symbol").alias("symbol")
        )
        remaining, stats = materialize(
            pairs.join(degrees.filter(col("pairs") == 1), "symbol", "left_anti")
        )
        drop_materialized(pairs)
        if stats["rows"] in (0, previous_count):
            return remaining
        pairs, previous_count = remaining, stats["rows"]


def find_arbitrage_cycles(
    tickers: DataFrame,
    pairs: DataFrame,
    fee_pct: float = 0.1,
    max_plausible_pct: float = 25.0,
) -> DataFrame:
    """Find trade cycles that are profitable after a fee on each trade.

    Each snapshot holds the last price of every trading pair in one clock hour. Rates multiply along a path,
    so with log rates as edge weights, an arbitrage opportunity is a positive-weight cycle.
    All profitable triangles are returned; see ``operators.cycles`` for how longer cycles are selected.

    A profit above ``max_plausible_pct`` suggests a bad quote. Such rows are kept with ``is_plausible`` false.
    """
    priced_pairs = _prune_leaf_assets(_filter_trading_pairs(pairs)).join(
        get_latest_pair_prices(tickers, "hour_start"), "symbol"
    )
    log_rate = when(col("is_base"), ln("price")).otherwise(-ln("price")) + math.log1p(
        -fee_pct / 100
    )
    edges = priced_pairs.select(
        "hour_start", "symbol", "price", _explode_directed_edges()
    ).select(
        unix_micros("hour_start").alias("graph"),
        col("asset").alias("node"),
        col("neighbour").alias("target"),
        col("symbol").alias("label"),
        log_rate.alias("weight"),
    )
    profit_pct = expm1("gain") * 100
    return find_positive_cycles(edges).select(
        timestamp_micros("graph").alias("hour_start"),
        array_join(array_append("nodes", element_at("nodes", 1)), ">").alias("route"),
        array_join("labels", ",").alias("pairs"),
        size("labels").alias("trades"),
        profit_pct.alias("profit_pct"),
        (profit_pct <= max_plausible_pct).alias("is_plausible"),
    )


def cross_rate_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours when a cross pair deviated by over 0.5% from the rate implied by its two USDT pairs."""
    return find_triangular_discrepancies(
        ticker_records(spark, data_dir), read_input(spark, data_dir, "exchange_pairs")
    )


def usdt_conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's USDT price via the shortest path of trading pairs."""
    return find_conversion_routes(
        ticker_records(spark, data_dir), read_input(spark, data_dir, "exchange_pairs")
    )


def arbitrage_cycle_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profitable trade cycles of any length in each hourly price snapshot."""
    return find_arbitrage_cycles(
        ticker_records(spark, data_dir), read_input(spark, data_dir, "exchange_pairs")
    )
