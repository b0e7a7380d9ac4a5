-- uses: log_returns
SELECT *, avg(price_usd) OVER last_week AS avg_7d, avg(price_usd) OVER last_month AS avg_30d,
       stddev_samp(log_return) OVER last_week AS volatility_7d,
       stddev_samp(log_return) OVER last_month AS volatility_30d
FROM log_returns
WINDOW last_week AS (PARTITION BY coin_id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING),
       last_month AS (PARTITION BY coin_id ORDER BY date RANGE INTERVAL 29 DAY PRECEDING)
