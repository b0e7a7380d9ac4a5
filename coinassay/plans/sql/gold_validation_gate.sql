-- uses: gold_top_coins, market_summary, gold_volatility_ranking
SELECT *, bool_and(passed) OVER () AS run_passed
FROM (
    SELECT 'top_coins' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM gold_top_coins
    UNION ALL SELECT 'market_sentiment', 1, total_coins_tracked > 0 FROM market_summary
    UNION ALL SELECT 'volatility_ranking', count(*), count(*) > 0 FROM gold_volatility_ranking
)
