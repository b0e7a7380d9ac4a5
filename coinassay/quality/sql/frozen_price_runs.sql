-- uses: priced_quotes
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ingestion_timestamp, record_id) AS place,
           row_number() OVER (
               PARTITION BY symbol, exchange_price_usd ORDER BY ingestion_timestamp, record_id
           ) AS repeat,
           count(*) OVER (PARTITION BY symbol) AS places
    FROM priced_quotes
)
SELECT symbol, min(ingestion_timestamp) AS frozen_from, max(ingestion_timestamp) AS frozen_to,
       exchange_price_usd AS price, count(*) AS quotes, bool_or(place = places) AS ongoing
FROM numbered
GROUP BY symbol, exchange_price_usd, place - repeat
HAVING max(ingestion_timestamp) >= min(ingestion_timestamp) + INTERVAL 48 HOUR
