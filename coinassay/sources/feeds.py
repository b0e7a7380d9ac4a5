"""Definitions and JSON record schemas for the three feeds.

Every field is declared as a string. Numbers often arrive quoted, and casting them afterwards
prevents one malformed value from invalidating the rest of its record.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    name: str
    source: str
    payload_table: str
    record_type: str
    answers_with_list: bool = True


MARKETS = Feed(
    name="markets",
    source="markets",
    payload_table="market_payloads",
    record_type="""struct<
        id: string, symbol: string, name: string, current_price: string, market_cap: string,
        total_volume: string, price_change_percentage_24h: string,
        price_change_percentage_1h_in_currency: string, price_change_percentage_7d_in_currency: string,
        circulating_supply: string, ath: string,
        roi: struct<times: string, currency: string, percentage: string>>""",
)

TICKERS = Feed(
    name="tickers",
    source="ticker_24h",
    payload_table="ticker_payloads",
    record_type="""struct<
        symbol: string, lastPrice: string, volume: string, priceChangePercent: string,
        highPrice: string, lowPrice: string, count: string>""",
)

GLOBAL = Feed(
    name="global",
    source="global",
    payload_table="global_payloads",
    record_type="""struct<data: struct<
        total_market_cap: struct<usd: string>, total_volume: struct<usd: string>,
        market_cap_percentage: struct<btc: string, eth: string>, active_cryptocurrencies: string>>""",
    answers_with_list=False,
)

FEEDS = (MARKETS, TICKERS, GLOBAL)

# The listing's price change field for each interval. The feed omits intervals that were not requested.
CHANGE_FIELDS = {
    "1h": "price_change_percentage_1h_in_currency",
    "24h": "price_change_percentage_24h",
    "7d": "price_change_percentage_7d_in_currency",
}

# Sort orders supported by the listing endpoint, as (sort field, is descending).
LISTING_ORDERS = {
    "market_cap_desc": ("market_cap", True),
    "market_cap_asc": ("market_cap", False),
    "volume_desc": ("total_volume", True),
    "volume_asc": ("total_volume", False),
}


@dataclass(frozen=True)
class ListingRequest:
    """Request options for the coin listing endpoint, also used to validate the returned pages."""

    currency: str = "usd"
    order: str = "market_cap_desc"
    page_size: int = 100
    change_spans: tuple[str, ...] = tuple(CHANGE_FIELDS)

    def __post_init__(self) -> None:
        if self.order not in LISTING_ORDERS or not set(self.change_spans) <= set(
            CHANGE_FIELDS
        ):
            raise ValueError(
                f"The listing has the orders {list(LISTING_ORDERS)} and the spans {list(CHANGE_FIELDS)}"
            )

    def parameters(self) -> dict[str, str]:
        """Return the query parameters for an ``Endpoint``."""
        return {
            "vs_currency": self.currency,
            "order": self.order,
            "per_page": str(self.page_size),
            "page": "{page}",
            "price_change_percentage": ",".join(self.change_spans),
        }
