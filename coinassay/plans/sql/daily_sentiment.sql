-- The market summary of every date.
-- uses: closes
SELECT date, count(*) AS total_coins_tracked,
       sum(market_cap_usd) AS total_market_cap_usd,
       sum(volume_24h_usd) AS total_volume_24h_usd,
       avg(coalesce(change_24h, 0)) AS avg_change_24h_pct,
       count(*) FILTER (change_24h > 0) / count(*) * 100 AS pct_coins_up_24h,
       max(coalesce(change_24h, 0)) AS best_performer_24h_pct,
       min(coalesce(change_24h, 0)) AS worst_performer_24h_pct,
       max(ingestion_timestamp) AS snapshot_timestamp
FROM closes
GROUP BY date
