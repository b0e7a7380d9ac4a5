-- The coin objects of each date's last run that has any.
-- uses: landed_elements
WITH texts AS (
    SELECT payload_id, position, run_at, ingestion_date,
           element ->> 'id' AS id, element ->> 'symbol' AS symbol, element ->> 'name' AS name,
           element ->> '$.roi.currency' AS roi_currency,
           element ->> 'current_price' AS text_current_price,
           element ->> 'market_cap' AS text_market_cap,
           element ->> 'total_volume' AS text_total_volume,
           element ->> 'price_change_percentage_24h' AS text_price_change_percentage_24h,
           element ->> 'price_change_percentage_1h_in_currency' AS text_price_change_percentage_1h_in_currency,
           element ->> 'price_change_percentage_7d_in_currency' AS text_price_change_percentage_7d_in_currency,
           element ->> 'circulating_supply' AS text_circulating_supply,
           element ->> 'ath' AS text_ath,
           element ->> '$.roi.times' AS text_roi_times,
           element ->> '$.roi.percentage' AS text_roi_percentage
    FROM landed_elements
    WHERE feed = 'markets' AND json_type(element) = 'OBJECT'
    QUALIFY run_at = max(run_at) OVER (PARTITION BY ingestion_date)
)
SELECT payload_id, position, id, symbol, name, roi_currency, run_at AS ingestion_timestamp, ingestion_date,
       CASE WHEN regexp_full_match(COLUMNS('text_(.+)'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(COLUMNS('text_(.+)') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('text_(.+)') AS DOUBLE) END AS '\1'
FROM texts
