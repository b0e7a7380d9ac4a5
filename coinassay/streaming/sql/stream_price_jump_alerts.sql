-- uses: priced_quotes
SELECT *, (price - previous_price) / previous_price * 100 AS move_pct
FROM (
    SELECT record_id, symbol, ingestion_timestamp, exchange_price_usd AS price,
           lag(ingestion_timestamp) OVER pair AS previous_at, lag(exchange_price_usd) OVER pair AS previous_price
    FROM priced_quotes
    WINDOW pair AS (PARTITION BY symbol ORDER BY ingestion_timestamp, record_id)
)
WHERE ingestion_timestamp <= previous_at + INTERVAL 1 HOUR AND abs((price - previous_price) / previous_price * 100) > 2
