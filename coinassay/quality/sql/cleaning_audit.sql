-- uses: listings, ticker_polls
SELECT feed, date, count(*) AS rows_in, count(*) FILTER (price IS NULL) AS missing_price,
       count(*) FILTER (price <= 0) AS nonpositive_price, count(*) FILTER (price > 0) AS rows_kept,
       count(*) FILTER (price > 0 AND imputed) AS rows_imputed, count(*) - count(DISTINCT record_id) AS repeated_rows
FROM (
    SELECT 'markets' AS feed, date, record_id, price_usd AS price,
           change_1h IS NULL OR change_24h IS NULL OR change_7d IS NULL AS imputed
    FROM listings
    UNION ALL SELECT 'tickers', date, record_id, exchange_price_usd, false FROM ticker_polls
)
GROUP BY feed, date
