-- uses: daily_sentiment
SELECT * REPLACE (
    TRY_CAST(total_market_cap_usd AS BIGINT) AS total_market_cap_usd,
    TRY_CAST(total_volume_24h_usd AS BIGINT) AS total_volume_24h_usd
)
FROM daily_sentiment
