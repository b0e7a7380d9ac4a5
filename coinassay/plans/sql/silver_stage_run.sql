-- uses: silver_prices, silver_tickers, silver_unified
SELECT table_name, date, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
       CAST(sum(num_trades_24h) AS BIGINT) AS trades, max(ingestion_timestamp) AS last_ingestion
FROM (
    SELECT 'tickers' AS table_name, date, symbol, num_trades_24h, ingestion_timestamp FROM silver_tickers
    UNION ALL SELECT 'prices', date, symbol, NULL, ingestion_timestamp FROM silver_prices
    UNION ALL SELECT 'unified', date, symbol, num_trades_24h, ingestion_timestamp FROM silver_unified
)
GROUP BY table_name, date
