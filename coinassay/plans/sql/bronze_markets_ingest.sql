-- uses: raw_markets
SELECT payload_id, id, symbol, name, current_price, market_cap, total_volume, price_change_percentage_24h,
       price_change_percentage_1h_in_currency, price_change_percentage_7d_in_currency, circulating_supply, ath,
       roi_times, roi_currency, roi_percentage, ingestion_timestamp, 'markets' AS source, ingestion_date
FROM raw_markets
