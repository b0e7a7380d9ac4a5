-- uses: priced_quotes
SELECT symbol, time_bucket(INTERVAL 6 HOUR, ingestion_timestamp) - to_hours(hours_back) AS window_start,
       count(*) AS quotes, max(price) AS max_price, min(price) AS min_price,
       (max(price) - min(price)) / min(price) * 100 AS volatility_pct
FROM (SELECT *, exchange_price_usd AS price, unnest([0, 6, 12, 18]) AS hours_back FROM priced_quotes)
GROUP BY 1, 2
