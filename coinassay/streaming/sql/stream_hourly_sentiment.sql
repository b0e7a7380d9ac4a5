-- uses: priced_listings
SELECT hour_start, count(*) AS coins, sum(total_volume) AS total_volume_usd, avg(change) AS avg_change_24h_pct,
       100 * count(*) FILTER (change > 0) / count(*) AS pct_coins_up_24h,
       max(change) AS best_performer_24h_pct, min(change) AS worst_performer_24h_pct
FROM (
    SELECT *, coalesce(change_24h, 0) AS change FROM priced_listings
    QUALIFY row_number() OVER (PARTITION BY coin_id, hour_start ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
)
GROUP BY hour_start
