-- uses: gold_volatility_ranking
SELECT *, position <= 15 AS charted
FROM (
    SELECT row_number() OVER (ORDER BY volatility_pct DESC NULLS LAST, coin_id) AS position,
           coin_id, symbol, name, volatility_pct
    FROM gold_volatility_ranking
)
WHERE position <= 20
