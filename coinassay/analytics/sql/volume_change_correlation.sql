-- uses: closes
WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY date ORDER BY volume)
               + (count(*) OVER (PARTITION BY date, volume) - 1) / 2 AS by_volume,
           rank() OVER (PARTITION BY date ORDER BY move)
               + (count(*) OVER (PARTITION BY date, move) - 1) / 2 AS by_move
    FROM (SELECT date, total_volume AS volume, abs(coalesce(change_24h, 0)) AS move FROM closes WHERE total_volume > 0)
)
SELECT date, count(*) AS coins,
       CASE WHEN min(volume) < max(volume) AND min(move) < max(move) THEN corr(ln(volume), move) END AS pearson,
       CASE WHEN min(volume) < max(volume) AND min(move) < max(move) THEN corr(by_volume, by_move) END AS spearman
FROM ranked
GROUP BY date
