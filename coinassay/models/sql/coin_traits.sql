-- What the coins are clustered by.
-- uses: closes
SELECT coin_id, avg(change_24h) AS mean_change, stddev_samp(change_24h) AS change_stddev,
       avg(ln(total_volume / market_cap)) AS log_turnover
FROM closes
WHERE change_24h IS NOT NULL AND total_volume > 0 AND market_cap > 0
GROUP BY coin_id
HAVING count(*) >= 7
