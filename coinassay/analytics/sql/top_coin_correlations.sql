-- uses: latest_closes, log_returns
WITH returns AS (
    SELECT * FROM log_returns
    WHERE log_return IS NOT NULL AND coin_id IN (
        SELECT coin_id FROM latest_closes WHERE market_cap IS NOT NULL ORDER BY market_cap DESC, coin_id LIMIT 100
    )
)
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS days,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM returns a JOIN returns b ON a.date = b.date AND a.coin_id < b.coin_id
GROUP BY a.coin_id, b.coin_id
HAVING count(*) >= 10
