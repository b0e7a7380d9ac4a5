-- The ticker objects of every run, their numbers still as text.
-- uses: landed_elements
SELECT payload_id, position, element ->> 'symbol' AS symbol, element ->> 'lastPrice' AS last_price,
       element ->> 'volume' AS volume, element ->> 'priceChangePercent' AS price_change_percent,
       element ->> 'highPrice' AS high_price, element ->> 'lowPrice' AS low_price,
       CASE WHEN regexp_full_match(element ->> 'count', ' *[+-]?\d+ *')
            THEN TRY_CAST(element ->> 'count' AS BIGINT) END AS trade_count,
       run_at AS ingestion_timestamp, ingestion_date
FROM landed_elements
WHERE feed = 'tickers' AND json_type(element) = 'OBJECT'
