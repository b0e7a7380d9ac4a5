-- uses: priced_quotes
WITH held AS (
    SELECT symbol, date, exchange_price_usd, ingestion_timestamp AS since,
           least(lead(ingestion_timestamp) OVER (PARTITION BY symbol ORDER BY ingestion_timestamp),
                 ingestion_timestamp + INTERVAL 24 HOUR) AS till
    FROM (
        SELECT * FROM priced_quotes
        QUALIFY row_number() OVER (PARTITION BY symbol, ingestion_timestamp ORDER BY record_id DESC) = 1
    )
), split AS (
    SELECT *, least(epoch_us(till), epoch_us(day + 1)) - greatest(epoch_us(since), epoch_us(day)) AS micros
    FROM (SELECT *, unnest([date, date + 1]) AS day FROM held)
)
SELECT symbol, day AS date, sum(micros) / 1e6 AS covered_seconds,
       sum(exchange_price_usd * micros) / sum(micros) AS avg_price
FROM split
WHERE micros > 0
GROUP BY symbol, day
