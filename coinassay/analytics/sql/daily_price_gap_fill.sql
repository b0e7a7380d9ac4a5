-- uses: closes
WITH calendar AS (
    SELECT coin_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM closes
    GROUP BY coin_id
)
SELECT calendar.coin_id, calendar.date, price_usd, calendar.date - closes.date AS days_carried,
       (price_usd / lag(price_usd) OVER (PARTITION BY calendar.coin_id ORDER BY calendar.date) - 1) * 100 AS return_pct
FROM calendar
ASOF JOIN closes ON closes.coin_id = calendar.coin_id AND closes.date <= calendar.date
