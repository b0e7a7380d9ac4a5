-- uses: latest_closes
SELECT coin_id, symbol, name, volume_24h_usd, coalesce(change_24h, 0) AS price_change_24h_pct, market_cap_usd
FROM latest_closes
WHERE rank <= 20
