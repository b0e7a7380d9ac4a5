-- uses: closes
WITH ranked AS (
    SELECT date, CASE WHEN market_cap > 0 THEN market_cap END AS cap, coalesce(change_24h, 0) AS change,
           rank() OVER (PARTITION BY date ORDER BY market_cap DESC NULLS LAST) AS rank,
           sum(market_cap) FILTER (market_cap > 0) OVER (PARTITION BY date) AS whole_cap
    FROM closes
), tiered AS (
    SELECT *, unnest([
        CASE WHEN cap IS NULL THEN 'no_cap' WHEN rank <= 20 THEN 'top_20' WHEN rank <= 100 THEN 'top_100'
             ELSE 'rest' END,
        'all'
    ]) AS tier
    FROM ranked
)
SELECT date, tier, count(*) AS coins, sum(cap) AS market_cap_usd, 100 * sum(cap) / max(whole_cap) AS cap_share_pct,
       100 * count(*) FILTER (change > 0) / count(*) AS pct_coins_up, avg(change) AS avg_change_pct,
       sum(change * cap) / sum(cap) AS weighted_change_pct
FROM tiered
GROUP BY date, tier
