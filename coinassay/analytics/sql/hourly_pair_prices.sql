-- Each pair's last price of every clock hour, under its exact symbol.
-- uses: priced_quotes
SELECT pair, hour_start, exchange_price_usd AS price
FROM priced_quotes
QUALIFY row_number() OVER (PARTITION BY pair, hour_start ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
