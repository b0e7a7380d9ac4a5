-- uses: closes
WITH stepped AS (
    SELECT coin_id, date, dense_rank() OVER (ORDER BY date) AS step, min(date) OVER (PARTITION BY coin_id) AS first_date
    FROM closes
)
SELECT days.date, count(today.coin_id) AS coins, count(*) FILTER (today.date = today.first_date) AS new_coins,
       count(*) FILTER (today.date > today.first_date AND before.coin_id IS NULL) AS returned_coins,
       count(*) FILTER (today.coin_id IS NULL) AS dropped_coins
FROM stepped today
FULL JOIN stepped before ON before.coin_id = today.coin_id AND before.step + 1 = today.step
JOIN (SELECT DISTINCT step, date FROM stepped) days ON days.step = coalesce(today.step, before.step + 1)
GROUP BY days.date
