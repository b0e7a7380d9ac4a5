-- uses: listings, ticker_polls
SELECT feed, days_late, count(*) AS records, count(DISTINCT date) AS dates,
       100 * sum(count(*)) OVER (PARTITION BY feed ORDER BY days_late)
           / sum(count(*)) OVER (PARTITION BY feed) AS landed_by_then_pct
FROM (
    SELECT 'markets' AS feed, record_id, date, CAST(landed_at AS DATE) - date AS days_late FROM listings
    UNION SELECT 'tickers', record_id, date, CAST(landed_at AS DATE) - date FROM ticker_polls
)
GROUP BY feed, days_late
