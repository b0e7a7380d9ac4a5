-- uses: closes
WITH ranked AS (
    SELECT date, coin_id, rank() OVER (PARTITION BY date ORDER BY market_cap_usd DESC) AS rank,
           dense_rank() OVER (ORDER BY date) AS step
    FROM closes
    WHERE market_cap_usd IS NOT NULL
)
SELECT days.date, coin_id, rank, previous_rank,
       CASE WHEN previous_rank IS NULL OR previous_rank > 20 THEN 'entered'
            WHEN rank IS NULL OR rank > 20 THEN 'left'
            WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down' ELSE 'same' END AS move
FROM (SELECT step, coin_id, rank FROM ranked)
FULL JOIN (SELECT step + 1 AS step, coin_id, rank AS previous_rank FROM ranked) USING (step, coin_id)
JOIN (SELECT DISTINCT step, date FROM ranked) days USING (step)
WHERE rank <= 20 OR previous_rank <= 20
