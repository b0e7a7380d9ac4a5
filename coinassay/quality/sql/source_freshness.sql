-- uses: listings, ticker_polls
WITH polls AS (
    SELECT 'markets' AS feed, record_id, date, landed_at, price_usd AS price FROM listings
    UNION SELECT 'tickers', record_id, date, landed_at, exchange_price_usd FROM ticker_polls
), calendar AS (
    SELECT unnest(['markets', 'tickers']) AS feed, CAST(day AS DATE) AS date
    FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS day FROM polls)
), counted AS (
    SELECT feed, date, count(record_id) AS records, count(*) FILTER (price > 0) AS priced_records,
           count(*) FILTER (CAST(landed_at AS DATE) > date) AS late_records
    FROM calendar LEFT JOIN polls USING (feed, date)
    GROUP BY feed, date
)
SELECT *, date - served_date AS days_stale, coalesce(date = served_date, false) AS is_fresh
FROM (
    SELECT *, (SELECT max(p.date) FROM polls p WHERE p.feed = c.feed AND p.date <= c.date AND price > 0) AS served_date
    FROM counted c
)
