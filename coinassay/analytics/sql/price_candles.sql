-- uses: priced_quotes
SELECT symbol, grain, CAST(date_trunc(grain, date) AS DATE) AS period_start,
       first(price ORDER BY ingestion_timestamp, record_id) AS open_price, max(price) AS max_price,
       min(price) AS min_price, last(price ORDER BY ingestion_timestamp, record_id) AS close_price,
       count(*) AS quotes, (max(price) - min(price)) / min(price) * 100 AS range_pct
FROM (SELECT *, exchange_price_usd AS price, unnest(['day', 'week', 'month']) AS grain FROM priced_quotes)
GROUP BY 1, 2, 3
