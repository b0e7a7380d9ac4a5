-- uses: daily_sentiment
SELECT date, printf('$%.2fT', total_market_cap_usd / 1e12) AS market_cap_text,
       printf('$%.1fB', total_volume_24h_usd / 1e9) AS volume_text,
       printf('%.1f%%', pct_coins_up_24h) AS coins_up_text, printf('%.2f%%', avg_change_24h_pct) AS avg_change_text
FROM daily_sentiment
ORDER BY date DESC
LIMIT 1
