-- uses: closes
SELECT date, if(change_24h > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY date, change_24h > 0 ORDER BY abs(change_24h) DESC, coin_id) AS position,
       coin_id, symbol, price_usd, change_24h AS change_24h_pct
FROM closes
WHERE change_24h <> 0
QUALIFY position <= 10
