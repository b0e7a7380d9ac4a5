-- uses: listings, ticker_polls
WITH coins AS (SELECT * FROM listings WHERE price_usd > 0),
     pairs AS (SELECT * FROM ticker_polls WHERE exchange_price_usd > 0)
SELECT *, rows_checked > 0 AND rows_failed = 0 AS passed
FROM (
    SELECT 'markets' AS feed, 'symbol_present' AS check_name, count(*) AS rows_checked,
           count(*) FILTER (symbol IS NULL) AS rows_failed FROM coins
    UNION ALL SELECT 'markets', 'cap_positive', count(*), count(*) FILTER (coalesce(market_cap, 0) <= 0) FROM coins
    UNION ALL SELECT 'markets', 'volume_present', count(*), count(*) FILTER (total_volume IS NULL) FROM coins
    UNION ALL SELECT 'markets', 'record_unique', count(*), count(*) - count(DISTINCT record_id) FROM coins
    UNION ALL SELECT 'tickers', 'range_present', count(*), count(*) FILTER (high_24h IS NULL OR low_24h IS NULL)
              FROM pairs
    UNION ALL SELECT 'tickers', 'low_positive', count(*), count(*) FILTER (low_24h <= 0) FROM pairs
    UNION ALL SELECT 'tickers', 'price_in_range', count(*),
                     count(*) FILTER (exchange_price_usd < low_24h OR exchange_price_usd > high_24h) FROM pairs
    UNION ALL SELECT 'tickers', 'record_unique', count(*), count(*) - count(DISTINCT record_id) FROM pairs
)
