-- uses: loaded_snapshot, daily_run_end_to_end, landed_payloads, landed_elements
WITH published AS (
    SELECT 'top_coins' AS table_name, coin_id FROM daily_run_end_to_end
    UNION ALL SELECT 'market_sentiment', coin_id FROM loaded_snapshot
    UNION ALL SELECT 'volatility_ranking', coin_id FROM loaded_snapshot
    WHERE high_price IS NOT NULL AND low_price IS NOT NULL
), origins AS (
    SELECT coin_id, 'markets' AS feed, markets_origin[1] AS payload_id, markets_origin[2] AS position
    FROM loaded_snapshot
    UNION ALL SELECT coin_id, 'tickers', tickers_origin[1], tickers_origin[2] FROM loaded_snapshot
)
SELECT table_name, coin_id, feed, payload_id, landed_payloads.run_at, page, CAST(position AS INT) AS position,
       element ->> 'symbol' AS raw_symbol
FROM published
JOIN origins USING (coin_id)
JOIN landed_elements USING (feed, payload_id, position)
JOIN landed_payloads USING (feed, payload_id)
WHERE feed = 'markets' OR table_name <> 'market_sentiment'
