-- uses: priced_listings
SELECT *, (price_usd - previous_high) / previous_high * 100 AS excess_pct
FROM (
    SELECT record_id, coin_id, ingestion_timestamp, price_usd,
           max(greatest(price_usd, ath)) OVER (
               PARTITION BY coin_id ORDER BY ingestion_timestamp, record_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS previous_high
    FROM priced_listings
)
WHERE price_usd > previous_high
