-- uses: listings
SELECT date, row_number() OVER (PARTITION BY date ORDER BY market_cap DESC NULLS LAST, coin_id) AS position,
       coin_id, given_symbol AS symbol, market_cap, price_usd AS current_price
FROM (
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY coin_id, date ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
)
QUALIFY position <= 100
