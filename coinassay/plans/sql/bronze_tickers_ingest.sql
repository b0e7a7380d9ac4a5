-- uses: landed_tickers
SELECT payload_id, symbol, last_price, volume, price_change_percent, high_price, low_price, trade_count,
       ingestion_timestamp, 'ticker_24h' AS source, ingestion_date
FROM landed_tickers
WHERE ends_with(symbol, 'USDT')
QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY ingestion_date)
