-- The periods in which each coin kept one symbol and name.
-- uses: listings
WITH sightings AS (
    SELECT * FROM listings
    WHERE symbol IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coin_id, ingestion_timestamp ORDER BY record_id DESC) = 1
), changes AS (
    SELECT * FROM sightings
    WINDOW coin AS (PARTITION BY coin_id ORDER BY ingestion_timestamp)
    QUALIFY symbol IS DISTINCT FROM lag(symbol) OVER coin OR name IS DISTINCT FROM lag(name) OVER coin
)
SELECT coin_id, row_number() OVER coin AS version, symbol, name, ingestion_timestamp AS valid_from,
       lead(ingestion_timestamp) OVER coin AS valid_to, lead(ingestion_timestamp) OVER coin IS NULL AS is_current
FROM changes
WINDOW coin AS (PARTITION BY coin_id ORDER BY ingestion_timestamp)
