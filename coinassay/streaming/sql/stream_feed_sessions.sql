-- uses: priced_quotes
SELECT symbol, min(ingestion_timestamp) AS first_quote_at, max(ingestion_timestamp) AS last_quote_at, count(*) AS quotes
FROM (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY symbol ORDER BY ingestion_timestamp) AS session
    FROM (
        SELECT *, ingestion_timestamp > INTERVAL 25 HOUR
                  + lag(ingestion_timestamp) OVER (PARTITION BY symbol ORDER BY ingestion_timestamp) AS after_silence
        FROM priced_quotes
    )
)
GROUP BY symbol, session
