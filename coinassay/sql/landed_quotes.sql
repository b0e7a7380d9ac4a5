-- The priced USDT tickers of every run, parsed.
-- uses: landed_tickers
SELECT * FROM (
    SELECT payload_id, position, upper(regexp_replace(symbol, 'USDT$', '')) AS symbol, trade_count,
           ingestion_timestamp, ingestion_date,
           CASE WHEN regexp_full_match(COLUMNS('price|volume'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(COLUMNS('price|volume') AS DOUBLE))
                THEN TRY_CAST(COLUMNS('price|volume') AS DOUBLE) END AS '\0'
    FROM landed_tickers
    WHERE ends_with(symbol, 'USDT')
)
WHERE last_price > 0
