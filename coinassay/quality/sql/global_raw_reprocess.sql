-- uses: landed_payloads
WITH metrics AS (
    SELECT payload_id, run_at, metric, json_extract(document, '$.data.' || metric) AS amounts
    FROM (
        SELECT *, unnest(['total_market_cap', 'total_volume', 'market_cap_percentage']) AS metric
        FROM landed_payloads
        WHERE feed = 'global'
    )
), texts AS (
    SELECT payload_id, metric, member.key AS code, run_at, member.value ->> '$' AS given
    FROM (SELECT * FROM metrics WHERE json_type(amounts) = 'OBJECT') objects, json_each(objects.amounts) member
)
SELECT payload_id, metric, code, run_at,
       CASE WHEN regexp_full_match(given, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(given AS DOUBLE)) THEN TRY_CAST(given AS DOUBLE) END AS amount
FROM texts
