-- Every ticker record in UTC, with its text parsed and its pair turned into a coin symbol.
WITH parsed AS (
    SELECT record_id, symbol AS pair, trade_count,
           make_timestamp(epoch_us(ingestion_timestamp)) AS ingestion_timestamp,
           make_timestamp(epoch_us(landed_at)) AS landed_at,
           CASE WHEN regexp_full_match(COLUMNS('price|volume'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(COLUMNS('price|volume') AS DOUBLE))
                THEN TRY_CAST(COLUMNS('price|volume') AS DOUBLE) END AS '\0'
    FROM ticker_records
)
SELECT record_id, pair, upper(regexp_replace(pair, 'USDT$', '')) AS symbol, ingestion_timestamp, landed_at,
       last_price AS exchange_price_usd, volume AS exchange_volume_24h,
       price_change_percent AS exchange_change_24h_pct, high_price AS high_24h, low_price AS low_24h,
       trade_count AS num_trades_24h,
       CAST(ingestion_timestamp AS DATE) AS date,
       date_trunc('hour', ingestion_timestamp) AS hour_start
FROM parsed
