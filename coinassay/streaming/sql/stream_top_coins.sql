-- uses: latest_closes
SELECT rank, coin_id, symbol, price_usd, market_cap_usd, ingestion_timestamp FROM latest_closes WHERE rank <= 20
