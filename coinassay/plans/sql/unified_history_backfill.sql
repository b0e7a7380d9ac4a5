-- uses: closes, closing_quotes
WITH served AS (
    SELECT *, (SELECT max(q.date) FROM closing_quotes q WHERE q.date <= closes.date) AS ticker_date FROM closes
)
SELECT served.date, coin_id, served.symbol, price_usd, ticker_date, exchange_price_usd, num_trades_24h,
       round((price_usd - exchange_price_usd) / price_usd * 100, 4) AS price_diff_pct
FROM served
LEFT JOIN closing_quotes quote ON quote.symbol = served.symbol AND quote.date = served.ticker_date
