-- uses: silver_unified
SELECT CASE WHEN volatility_pct IS NOT NULL THEN rank() OVER (ORDER BY volatility_pct DESC NULLS LAST) END AS rank,
       coin_id, symbol, name, price_usd, volatility_pct, high_24h, low_24h, num_trades_24h
FROM (SELECT *, round((high_24h - low_24h) / nullif(low_24h, 0) * 100, 2) AS volatility_pct FROM silver_unified)
WHERE high_24h IS NOT NULL AND low_24h IS NOT NULL
