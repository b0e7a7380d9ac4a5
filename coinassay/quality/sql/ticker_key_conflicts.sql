-- uses: ticker_polls
SELECT symbol, ingestion_timestamp, count(*) AS row_count, count(DISTINCT record_id) AS records,
       count(DISTINCT pair) AS spellings, min(exchange_price_usd) AS min_price, max(exchange_price_usd) AS max_price,
       if(count(DISTINCT record_id) = 1, 'redelivery', 'conflict') AS kind, max(record_id) AS winning_record_id
FROM ticker_polls
WHERE exchange_price_usd > 0
GROUP BY symbol, ingestion_timestamp
HAVING count(*) > 1
