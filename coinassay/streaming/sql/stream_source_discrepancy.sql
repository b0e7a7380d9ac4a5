-- uses: priced_listings, priced_quotes
SELECT coin_id, symbol, hour_start, price_usd, coalesce(quotes, 0) AS quotes, exchange_price_usd,
       exchange_price_usd / price_usd AS price_ratio
FROM (
    SELECT coin_id, symbol, hour_start, avg(price_usd) AS price_usd
    FROM priced_listings WHERE symbol IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT symbol, hour_start, count(*) AS quotes, avg(exchange_price_usd) AS exchange_price_usd
    FROM priced_quotes GROUP BY ALL
) USING (symbol, hour_start)
