-- The published summary without its timestamp, which is the run's clock.
-- uses: silver_unified
SELECT count(*) AS total_coins_tracked,
       TRY_CAST(sum(market_cap_usd) AS BIGINT) AS total_market_cap_usd,
       TRY_CAST(sum(volume_24h_usd) AS BIGINT) AS total_volume_24h_usd,
       avg(price_change_24h_pct) AS avg_change_24h_pct,
       avg(CAST(price_change_24h_pct > 0 AS INT)) * 100 AS pct_coins_up_24h,
       max(price_change_24h_pct) AS best_performer_24h_pct,
       min(price_change_24h_pct) AS worst_performer_24h_pct
FROM silver_unified
