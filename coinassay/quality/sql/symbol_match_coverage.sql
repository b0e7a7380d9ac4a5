-- uses: closes, closing_quotes
SELECT coalesce(c.date, q.date) AS date,
       count(coin_id) FILTER (q.symbol IS NOT NULL) AS matched_coins,
       count(coin_id) FILTER (q.symbol IS NULL) AS unmatched_coins,
       count(DISTINCT q.symbol) AS ticker_symbols,
       count(*) FILTER (coin_id IS NULL) AS unused_symbols,
       100 * coalesce(sum(market_cap) FILTER (market_cap > 0 AND q.symbol IS NOT NULL), 0)
           / sum(market_cap) FILTER (market_cap > 0) AS matched_cap_pct
FROM closes c
FULL JOIN closing_quotes q ON q.date = c.date AND q.symbol = c.symbol
GROUP BY 1
