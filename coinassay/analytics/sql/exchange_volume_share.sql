-- uses: closes, closing_quotes
SELECT date, symbol, coin_id, total_volume AS listed_volume_usd,
       exchange_volume_24h * exchange_price_usd AS exchange_volume_usd,
       100 * exchange_volume_24h * exchange_price_usd / total_volume AS exchange_share_pct
FROM closes JOIN closing_quotes USING (date, symbol)
WHERE total_volume > 0 AND exchange_volume_24h >= 0
QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY abs(ln(price_usd / exchange_price_usd)), coin_id) = 1
