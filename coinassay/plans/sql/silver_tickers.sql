-- uses: ticker_polls
SELECT record_id, symbol, exchange_price_usd, exchange_volume_24h, exchange_change_24h_pct, high_24h, low_24h,
       num_trades_24h, ingestion_timestamp, date
FROM ticker_polls
WHERE exchange_price_usd > 0
