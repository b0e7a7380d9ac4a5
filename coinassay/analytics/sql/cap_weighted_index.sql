-- uses: closes
WITH stepped AS (SELECT *, dense_rank() OVER (ORDER BY date) AS step FROM closes),
candidates AS (
    SELECT * FROM stepped WHERE market_cap > 0 QUALIFY rank() OVER (PARTITION BY date ORDER BY market_cap DESC) <= 20
), days AS (
    SELECT today.date, count(held.coin_id) AS members,
           coalesce(sum(held.market_cap * today.price_usd / held.price_usd) / sum(held.market_cap), 1) AS growth
    FROM stepped today
    LEFT JOIN candidates held ON held.coin_id = today.coin_id AND held.step = today.step - 1
    GROUP BY today.date
)
SELECT *, 100 * product(growth) OVER (ORDER BY date) AS index_level FROM days
