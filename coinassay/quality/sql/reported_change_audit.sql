-- uses: closes
WITH observed AS (
    SELECT today.date, today.change_24h AS reported,
           (today.price_usd - yesterday.price_usd) / yesterday.price_usd * 100 AS observed
    FROM closes AS today JOIN closes AS yesterday ON today.coin_id = yesterday.coin_id AND today.date = yesterday.date + 1
    WHERE today.ingestion_timestamp BETWEEN yesterday.ingestion_timestamp + INTERVAL 23 HOUR
                                        AND yesterday.ingestion_timestamp + INTERVAL 25 HOUR
)
SELECT date, count(reported) AS coins_compared,
       count(*) FILTER (abs(reported - observed) > 1) AS coins_disagreeing,
       count(*) FILTER ((reported > 0) <> (observed > 0)) AS wrong_direction,
       count(*) FILTER (reported IS NULL) AS coins_imputed,
       count(*) FILTER (reported IS NULL AND observed > 0) AS imputed_risers
FROM observed
GROUP BY date
