-- uses: hourly_comparisons
SELECT coin_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS comparisons,
       side * max(abs(price_diff_pct)) AS peak_diff_pct
FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY hour_start)
              - row_number() OVER (PARTITION BY coin_id, side ORDER BY hour_start) AS episode
    FROM (SELECT *, if(abs(price_diff_pct) > 1, sign(price_diff_pct), 0) AS side FROM hourly_comparisons)
)
WHERE side <> 0
GROUP BY coin_id, side, episode
HAVING count(*) >= 2
