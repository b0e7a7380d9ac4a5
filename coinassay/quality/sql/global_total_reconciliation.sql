-- uses: closes, bronze_global_ingest
SELECT date, tracked_cap_usd, tracked_volume_usd, global_cap_usd, global_volume_usd,
       100 * tracked_cap_usd / nullif(global_cap_usd, 0) AS cap_coverage_pct,
       100 * tracked_volume_usd / nullif(global_volume_usd, 0) AS volume_coverage_pct
FROM (
    SELECT date, sum(market_cap) AS tracked_cap_usd, sum(total_volume) AS tracked_volume_usd FROM closes GROUP BY date
)
FULL JOIN (
    SELECT ingestion_date AS date, total_market_cap_usd AS global_cap_usd, total_volume_usd AS global_volume_usd
    FROM bronze_global_ingest
) USING (date)
