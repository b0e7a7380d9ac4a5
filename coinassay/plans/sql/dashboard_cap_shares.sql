-- uses: latest_closes
SELECT *, 100 * CAST(market_cap_usd AS DOUBLE) / nullif(sum(market_cap_usd) OVER (), 0) AS share_pct
FROM (
    SELECT row_number() OVER (ORDER BY market_cap_usd DESC, coin_id) AS position, coin_id, name, market_cap_usd
    FROM latest_closes
    WHERE market_cap_usd IS NOT NULL
)
WHERE position <= 10
