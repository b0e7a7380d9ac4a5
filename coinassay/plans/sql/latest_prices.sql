-- Every coin's last priced listing, and when it was first priced.
-- uses: priced_listings
SELECT coin_id, record_id, symbol, name, price_usd, market_cap, ingestion_timestamp,
       min(ingestion_timestamp) OVER (PARTITION BY coin_id) AS first_seen
FROM priced_listings
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
