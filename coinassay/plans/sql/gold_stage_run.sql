-- uses: gold_top_coins, gold_volatility_ranking, market_summary
SELECT coin_id, coalesce(t.symbol, v.symbol) AS symbol, coalesce(t.price_usd, v.price_usd) AS price_usd,
       t.rank AS cap_rank, v.rank AS volatility_rank, volatility_pct,
       (SELECT pct_coins_up_24h FROM market_summary) AS pct_coins_up_24h
FROM gold_top_coins t FULL JOIN gold_volatility_ranking v USING (coin_id)
