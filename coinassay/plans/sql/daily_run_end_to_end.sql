-- uses: loaded_snapshot
SELECT rank() OVER (ORDER BY market_cap_usd DESC) AS rank,
       * EXCLUDE (high_price, low_price, markets_origin, tickers_origin)
FROM loaded_snapshot
WHERE market_cap_usd IS NOT NULL
QUALIFY rank <= 20
