-- Each coin's last price of every clock hour beside that hour's last quote.
-- uses: priced_listings, priced_quotes
SELECT coin_id, hour_start, symbol, price_usd, exchange_price_usd,
       round((price_usd - exchange_price_usd) / price_usd * 100, 4) AS price_diff_pct
FROM (
    SELECT * FROM priced_listings
    QUALIFY row_number() OVER (PARTITION BY coin_id, hour_start ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
)
JOIN (
    SELECT * FROM priced_quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, hour_start ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
) USING (symbol, hour_start)
