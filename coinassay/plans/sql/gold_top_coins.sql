-- uses: silver_unified
SELECT rank() OVER (ORDER BY market_cap_usd DESC) AS rank, coin_id, symbol, name, price_usd, market_cap_usd,
       volume_24h_usd, price_change_1h_pct, price_change_24h_pct, price_change_7d_pct, exchange_volume_24h,
       num_trades_24h, all_time_high_usd
FROM silver_unified
WHERE market_cap_usd IS NOT NULL
QUALIFY rank <= 20
