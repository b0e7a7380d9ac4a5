-- uses: listings
SELECT record_id, coin_id, symbol, name, price_usd, market_cap_usd, volume_24h_usd,
       coalesce(change_24h, 0) AS price_change_24h_pct, coalesce(change_1h, 0) AS price_change_1h_pct,
       coalesce(change_7d, 0) AS price_change_7d_pct, circulating_supply, ath AS all_time_high_usd,
       ingestion_timestamp, date
FROM listings
WHERE price_usd > 0
