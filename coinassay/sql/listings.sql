-- Every market record in UTC, with NaN and the infinities as null.
WITH renamed AS (
    SELECT record_id, id AS coin_id, symbol AS given_symbol, name,
           make_timestamp(epoch_us(ingestion_timestamp)) AS ingestion_timestamp,
           make_timestamp(epoch_us(landed_at)) AS landed_at,
           current_price AS raw_price_usd, market_cap AS raw_market_cap, total_volume AS raw_total_volume,
           circulating_supply AS raw_circulating_supply, ath AS raw_ath,
           price_change_percentage_1h_in_currency AS raw_change_1h, price_change_percentage_24h AS raw_change_24h,
           price_change_percentage_7d_in_currency AS raw_change_7d
    FROM market_records
), typed AS (
    SELECT record_id, coin_id, given_symbol, upper(given_symbol) AS symbol, name, ingestion_timestamp, landed_at,
           CASE WHEN isfinite(COLUMNS('raw_(.+)')) THEN COLUMNS('raw_(.+)') END AS '\1'
    FROM renamed
)
SELECT *, TRY_CAST(trunc(market_cap) AS BIGINT) AS market_cap_usd,
       TRY_CAST(trunc(total_volume) AS BIGINT) AS volume_24h_usd,
       CAST(ingestion_timestamp AS DATE) AS date, date_trunc('hour', ingestion_timestamp) AS hour_start
FROM typed
