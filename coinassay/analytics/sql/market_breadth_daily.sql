-- uses: closes
SELECT date, horizon, count(*) AS coins,
       100 * count(*) FILTER (change > 0) / count(*) AS pct_up,
       100 * count(*) FILTER (change < 0) / count(*) AS pct_down,
       100 * count(*) FILTER (change = 0) / count(*) AS pct_flat,
       median(change) AS median_change_pct,
       CAST(sum(sum(sign(change))) OVER (PARTITION BY horizon ORDER BY date) AS BIGINT) AS advance_decline_line
FROM (
    SELECT date, '1h' AS horizon, coalesce(change_1h, 0) AS change FROM closes
    UNION ALL SELECT date, '24h', coalesce(change_24h, 0) FROM closes
    UNION ALL SELECT date, '7d', coalesce(change_7d, 0) FROM closes
)
GROUP BY date, horizon
