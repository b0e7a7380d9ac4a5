-- uses: landed_quotes
SELECT payload_id, symbol, last_price AS exchange_price_usd, volume AS exchange_volume_24h,
       price_change_percent AS exchange_change_24h_pct, high_price AS high_24h, low_price AS low_24h,
       trade_count AS num_trades_24h, ingestion_timestamp, ingestion_date AS date
FROM landed_quotes
