"""Market metrics and symbol normalisation rules shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, left, length, upper, when

from coinassay.functions.numbers import as_column, percent

# The exchange's proxy for USD, the currency of the coin listing.
DOLLAR_ASSET = "USDT"


def is_dollar_pair(pair: Column | str) -> Column:
    return as_column(pair).endswith(DOLLAR_ASSET)


def to_coin_symbol(pair: Column | str) -> Column:
    """Convert a pair to its listing symbol by stripping one trailing ``USDT``, then upper-casing the rest."""
    base_asset = left(pair, length(pair) - len(DOLLAR_ASSET))
    return upper(when(is_dollar_pair(pair), base_asset).otherwise(as_column(pair)))


def price_diff_pct(
    listed: Column | str = "price_usd", quoted: Column | str = "exchange_price_usd"
) -> Column:
    """Return listed price minus exchange price as a percentage of the listed price, rounded to 4 decimals."""
    return F.round(percent(as_column(listed) - as_column(quoted), listed), 4)


def pct_change(base: Column | str, value: Column | str) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is zero."""
    return percent(as_column(value) - as_column(base), base)


def volatility_pct() -> Column:
    """Return the 24-hour range as a percentage of the low, rounded to the 2 decimals used for ranking coins."""
    return F.round(pct_change("low_24h", "high_24h"), 2)


def build_change_aggregates(change: Column | str) -> list[Column]:
    """Build aggregates for mean change, percentage of gainers, and best and worst change. Expects one row per coin."""
    change = as_column(change)
    return [
        avg(change).alias("avg_change_24h_pct"),
        percent(count_if(change > 0), count("*")).alias("pct_coins_up_24h"),
        F.max(change).alias("best_performer_24h_pct"),
        F.min(change).alias("worst_performer_24h_pct"),
    ]
