-- uses: landed_tickers
SELECT payload_id, symbol, last_price, volume, ingestion_timestamp
FROM landed_tickers
WHERE symbol IN (SELECT symbol FROM watched_pairs)
