-- uses: closes
WITH RECURSIVE numbered AS (
    SELECT coin_id, date, price_usd, row_number() OVER (PARTITION BY coin_id ORDER BY date) AS step FROM closes
), trend AS (
    SELECT *, price_usd AS ema_fast, price_usd AS ema_slow, CAST(1 AS DOUBLE) AS signal_ratio
    FROM numbered
    WHERE step = 1
    UNION ALL
    SELECT coin_id, date, price_usd, step, fast, slow, signal_ratio + 2 / 10 * (fast / slow - signal_ratio)
    FROM (
        SELECT later.*, ema_fast + 2 / 13 * (later.price_usd - ema_fast) AS fast,
               ema_slow + 2 / 27 * (later.price_usd - ema_slow) AS slow, signal_ratio
        FROM trend JOIN numbered later ON later.coin_id = trend.coin_id AND later.step = trend.step + 1
    )
)
SELECT coin_id, date, price_usd, ema_fast, ema_slow, ema_fast / ema_slow AS trend_ratio, signal_ratio FROM trend
