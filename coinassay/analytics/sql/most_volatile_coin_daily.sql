-- uses: closes, closing_quotes
SELECT *, count(*) OVER (PARTITION BY date) AS coins_compared
FROM (
    SELECT date, coin_id, symbol, name, round((high_24h - low_24h) / low_24h * 100, 2) AS volatility_pct
    FROM closes JOIN closing_quotes USING (date, symbol)
    WHERE high_24h IS NOT NULL AND low_24h <> 0
)
QUALIFY row_number() OVER (PARTITION BY date ORDER BY volatility_pct DESC, coin_id) = 1
