-- uses: listings, raw_markets
SELECT ingestion_date,
       CASE WHEN loaded.n IS NULL THEN 'kept' WHEN stored.n IS NULL THEN 'added' ELSE 'replaced' END AS outcome,
       coalesce(stored.n, 0) AS rows_before, coalesce(loaded.n, stored.n) AS rows_after,
       coalesce(loaded.coins, stored.coins) AS coins, coalesce(loaded.newest, stored.newest) AS last_ingestion
FROM (
    SELECT date AS ingestion_date, count(*) AS n, count(DISTINCT coin_id) AS coins, max(ingestion_timestamp) AS newest
    FROM listings GROUP BY date
) stored
FULL JOIN (
    SELECT ingestion_date, count(*) AS n, count(DISTINCT id) AS coins, max(ingestion_timestamp) AS newest
    FROM raw_markets GROUP BY ingestion_date
) loaded USING (ingestion_date)
