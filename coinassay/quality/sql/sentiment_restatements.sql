-- uses: closes, priced_listings
WITH first_closes AS (
    SELECT * FROM priced_listings
    WHERE CAST(landed_at AS DATE) <= date
    QUALIFY row_number() OVER (PARTITION BY coin_id, date ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
)
SELECT date,
       count(early.record_id) AS first_coins, sum(early.market_cap) AS first_market_cap_usd,
       100 * count(*) FILTER (early.change_24h > 0) / nullif(count(early.record_id), 0) AS first_pct_coins_up,
       count(*) AS final_coins, sum(late.market_cap) AS final_market_cap_usd,
       100 * count(*) FILTER (late.change_24h > 0) / count(*) AS final_pct_coins_up,
       count(*) FILTER (early.record_id <> late.record_id) AS closes_replaced
FROM closes AS late LEFT JOIN first_closes AS early USING (coin_id, date)
GROUP BY date
