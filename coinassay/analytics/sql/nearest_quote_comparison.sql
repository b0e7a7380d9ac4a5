-- uses: priced_listings, priced_quotes
SELECT p.record_id, coin_id, p.ingestion_timestamp, price_usd, q.record_id AS quote_record_id,
       q.ingestion_timestamp AS quote_time, exchange_price_usd,
       round((price_usd - exchange_price_usd) / price_usd * 100, 4) AS price_diff_pct
FROM priced_listings p
LEFT JOIN priced_quotes q ON q.symbol = p.symbol
    AND abs(epoch_us(q.ingestion_timestamp) - epoch_us(p.ingestion_timestamp)) <= 3600000000
QUALIFY row_number() OVER (
    PARTITION BY p.record_id
    ORDER BY abs(epoch_us(q.ingestion_timestamp) - epoch_us(p.ingestion_timestamp)),
             q.ingestion_timestamp, q.record_id DESC
) = 1
