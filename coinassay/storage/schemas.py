"""DDL schemas for the lake's tables."""

# Records with the same poll time are ordered by (record_id, position). Records parsed from a response use
# the payload ID and their index in the body; records from a history table use their own ID and position 0.
_LINEAGE_FIELDS = "record_id bigint, payload_id bigint, page int, position int"
_AUDIT_FIELDS = (
    "raw_json string, ingestion_timestamp timestamp, source string, ingestion_date date"
)

BRONZE_MARKETS = f"""
    {_LINEAGE_FIELDS}, id string, symbol string, name string, current_price double, market_cap double,
    total_volume double, price_change_percentage_24h double, price_change_percentage_1h_in_currency double,
    price_change_percentage_7d_in_currency double, circulating_supply double, ath double,
    roi_times double, roi_currency string, roi_percentage double, {_AUDIT_FIELDS}"""

BRONZE_TICKERS = f"""
    {_LINEAGE_FIELDS}, symbol string, last_price string, volume string, price_change_percent string,
    high_price string, low_price string, trade_count bigint, {_AUDIT_FIELDS}"""

BRONZE_GLOBAL = f"""
    payload_id bigint, total_market_cap_usd double, total_volume_usd double, total_market_cap_usd_text string,
    total_volume_usd_text string, btc_dominance double, eth_dominance double, active_cryptocurrencies bigint,
    {_AUDIT_FIELDS}"""

QUARANTINE = """
    feed string, payload_id bigint, run_at timestamp, http_status int, reason string,
    bad_positions array<int>, body string, ingestion_date date, run_id bigint"""

_COIN_METRIC_FIELDS = """
    name string, price_usd double, market_cap_usd bigint, volume_24h_usd bigint, price_change_24h_pct double,
    price_change_1h_pct double, price_change_7d_pct double, circulating_supply double, all_time_high_usd double,
    ingestion_timestamp timestamp, date date"""

QUOTE_METRIC_FIELDS = """
    exchange_price_usd double, exchange_volume_24h double, exchange_change_24h_pct double,
    high_24h double, low_24h double, num_trades_24h bigint"""

PRICES = f"record_id bigint, position int, coin_id string, symbol string, {_COIN_METRIC_FIELDS}"

TICKERS = f"record_id bigint, position int, symbol string, {QUOTE_METRIC_FIELDS}, ingestion_timestamp timestamp, date date"

# The last four columns track lineage to the row's two source records.
UNIFIED = f"""
    symbol string, coin_id string, {_COIN_METRIC_FIELDS}, {QUOTE_METRIC_FIELDS}, ticker_date date, price_diff_pct double,
    record_id bigint, position int, ticker_record_id bigint, ticker_position int"""

UNIFIED_HISTORY = """
    date date, coin_id string, symbol string, price_usd double, ticker_date date, exchange_price_usd double,
    num_trades_24h bigint, price_diff_pct double"""

TOP_COINS = """
    rank int, coin_id string, symbol string, name string, price_usd double, market_cap_usd bigint,
    volume_24h_usd bigint, price_change_1h_pct double, price_change_24h_pct double, price_change_7d_pct double,
    exchange_volume_24h double, num_trades_24h bigint, all_time_high_usd double"""

CHANGE_SUMMARY_FIELDS = """
    avg_change_24h_pct double, pct_coins_up_24h double, best_performer_24h_pct double,
    worst_performer_24h_pct double"""

SENTIMENT_HISTORY = f"""
    date date, total_coins_tracked bigint, total_market_cap_usd decimal(38, 0), total_volume_24h_usd decimal(38, 0),
    {CHANGE_SUMMARY_FIELDS}, snapshot_timestamp timestamp"""

MARKET_SENTIMENT = f"{SENTIMENT_HISTORY}, snapshot_id bigint"

VOLATILITY_RANKING = """
    rank int, coin_id string, symbol string, name string, price_usd double, volatility_pct double,
    high_24h double, low_24h double, num_trades_24h bigint"""

LATEST_PRICES = """
    coin_id string, record_id bigint, symbol string, name string, price_usd double, market_cap double,
    ingestion_timestamp timestamp, first_seen timestamp"""

IDENTITY_OBSERVATIONS = """
    coin_id string, record_id bigint, symbol string, name string, ingestion_timestamp timestamp,
    date date, batch_id bigint"""

IDENTITY_HISTORY = """
    coin_id string, version int, symbol string, name string, valid_from timestamp, valid_to timestamp,
    is_current boolean"""

PAIR_SKETCHES = "date date, sketch binary"
