-- uses: silver_prices, closing_quotes
WITH coins AS (
    SELECT * FROM silver_prices
    WHERE date = (SELECT max(date) FROM silver_prices)
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
)
SELECT coins.symbol, coins.* EXCLUDE (symbol, record_id), exchange_price_usd, exchange_volume_24h,
       exchange_change_24h_pct, high_24h, low_24h, num_trades_24h, quote.date AS ticker_date,
       round((price_usd - exchange_price_usd) / price_usd * 100, 4) AS price_diff_pct
FROM coins
LEFT JOIN (SELECT * FROM closing_quotes WHERE date = (SELECT max(date) FROM closing_quotes)) quote
    ON quote.symbol = coins.symbol
