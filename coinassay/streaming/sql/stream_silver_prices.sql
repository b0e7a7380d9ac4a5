-- uses: priced_listings
SELECT record_id, coin_id, symbol, price_usd, market_cap_usd, volume_24h_usd,
       coalesce(change_24h, 0) AS price_change_24h_pct, ingestion_timestamp, date
FROM priced_listings
