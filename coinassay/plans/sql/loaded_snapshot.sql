-- The unified snapshot after a daily run over all payloads.
-- uses: raw_markets, loaded_quotes
WITH coins AS (
    SELECT * FROM raw_markets
    WHERE current_price > 0 AND id IS NOT NULL
      AND ingestion_date = (SELECT max(ingestion_date) FROM raw_markets WHERE current_price > 0)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY payload_id DESC, position DESC) = 1
), last_quotes AS (
    SELECT * FROM loaded_quotes
    WHERE ingestion_date = (SELECT max(ingestion_date) FROM loaded_quotes)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY payload_id DESC, position DESC) = 1
)
SELECT id AS coin_id, upper(coins.symbol) AS symbol, name, current_price AS price_usd,
       TRY_CAST(trunc(market_cap) AS BIGINT) AS market_cap_usd,
       TRY_CAST(trunc(total_volume) AS BIGINT) AS volume_24h_usd,
       coalesce(price_change_percentage_1h_in_currency, 0) AS price_change_1h_pct,
       coalesce(price_change_percentage_24h, 0) AS price_change_24h_pct,
       coalesce(price_change_percentage_7d_in_currency, 0) AS price_change_7d_pct,
       volume AS exchange_volume_24h, trade_count AS num_trades_24h, ath AS all_time_high_usd, high_price, low_price,
       [coins.payload_id, coins.position] AS markets_origin,
       [last_quotes.payload_id, last_quotes.position] AS tickers_origin
FROM coins
LEFT JOIN last_quotes ON last_quotes.symbol = upper(coins.symbol)
