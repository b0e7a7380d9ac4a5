-- uses: closes, closing_quotes
WITH matches AS (
    SELECT symbol, date, coin_id, market_cap, abs((exchange_price_usd - price_usd) / price_usd * 100) <= 5 AS agrees
    FROM closes JOIN closing_quotes USING (date, symbol)
), resolved AS (
    SELECT symbol, date, first(coin_id ORDER BY market_cap DESC NULLS LAST, coin_id) FILTER (agrees) AS coin_id,
           count(*) AS candidates, count(*) FILTER (agrees) AS agreeing
    FROM matches GROUP BY symbol, date
), periods AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date)
              - row_number() OVER (PARTITION BY symbol, coin_id ORDER BY date) AS period
    FROM resolved
)
SELECT symbol, coin_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       count(*) FILTER (agreeing > 1) AS ambiguous_days, CAST(sum(candidates - agreeing) AS BIGINT) AS false_matches
FROM periods
GROUP BY symbol, coin_id, period
