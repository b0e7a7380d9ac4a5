-- uses: landed_payloads
WITH texts AS (
    SELECT ingestion_date, body, run_at,
           document ->> '$.data.total_market_cap.usd' AS text_total_market_cap_usd,
           document ->> '$.data.total_volume.usd' AS text_total_volume_usd,
           document ->> '$.data.market_cap_percentage.btc' AS text_btc_dominance,
           document ->> '$.data.market_cap_percentage.eth' AS text_eth_dominance,
           document ->> '$.data.active_cryptocurrencies' AS text_active
    FROM landed_payloads
    WHERE feed = 'global' AND json_type(document) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY ingestion_date ORDER BY run_at DESC, payload_id DESC) = 1
), figures AS (
    SELECT ingestion_date, body, run_at,
           CASE WHEN regexp_full_match(COLUMNS('text_(.+)'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(COLUMNS('text_(.+)') AS DOUBLE))
                THEN TRY_CAST(COLUMNS('text_(.+)') AS DOUBLE) ELSE 0 END AS '\1'
    FROM texts
)
SELECT ingestion_date, total_market_cap_usd, total_volume_usd, btc_dominance, eth_dominance,
       CAST(trunc(active) AS BIGINT) AS active_cryptocurrencies, body AS raw_json,
       run_at AS ingestion_timestamp, 'global' AS source
FROM figures
