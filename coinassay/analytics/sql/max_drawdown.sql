-- uses: priced_quotes
WITH series AS (
    SELECT symbol, ingestion_timestamp, exchange_price_usd AS price, row_number() OVER pair AS place,
           max(exchange_price_usd) OVER pair AS peak
    FROM priced_quotes
    WINDOW pair AS (PARTITION BY symbol ORDER BY ingestion_timestamp, record_id)
), trough AS (
    SELECT *, (peak - price) / peak * 100 AS fall FROM series
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY (peak - price) / peak * 100 DESC, place) = 1
)
SELECT t.symbol, fall AS max_drawdown_pct, CASE WHEN fall > 0 THEN t.peak END AS peak_price,
       min(s.ingestion_timestamp) FILTER (fall > 0 AND s.price = t.peak) AS peak_at,
       CASE WHEN fall > 0 THEN t.ingestion_timestamp END AS trough_at,
       min(s.ingestion_timestamp) FILTER (fall > 0 AND s.place > t.place AND s.price >= t.peak) AS recovered_at
FROM trough t JOIN series s ON s.symbol = t.symbol
GROUP BY t.symbol, fall, t.peak, t.ingestion_timestamp
