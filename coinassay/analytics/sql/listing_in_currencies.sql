-- uses: closes, global_raw_reprocess
WITH totals AS (
    SELECT * FROM global_raw_reprocess WHERE metric = 'total_market_cap' AND amount > 0
), rates AS (
    SELECT own.code AS currency, own.run_at AS rate_at, arg_max(own.amount / usd.amount, payload_id) AS rate
    FROM totals AS own JOIN totals AS usd USING (payload_id)
    WHERE usd.code = 'usd'
    GROUP BY ALL
), wanted AS (
    SELECT * FROM closes, (SELECT DISTINCT currency FROM rates)
)
SELECT coin_id, date, wanted.currency, rate, rate_at,
       price_usd * rate AS price, market_cap * rate AS market_cap, total_volume * rate AS volume_24h
FROM wanted ASOF LEFT JOIN rates ON wanted.currency = rates.currency AND ingestion_timestamp >= rate_at
