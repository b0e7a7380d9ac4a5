-- uses: closes
SELECT date, symbol, count(*) AS coins, first(coin_id ORDER BY market_cap DESC NULLS LAST, coin_id) AS leading_coin_id,
       min(price_usd) AS min_price_usd, max(price_usd) AS max_price_usd
FROM closes
WHERE symbol IS NOT NULL
GROUP BY date, symbol
HAVING count(*) > 1
