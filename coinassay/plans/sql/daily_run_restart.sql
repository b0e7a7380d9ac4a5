-- uses: raw_markets, bronze_tickers_ingest, bronze_global_ingest, loaded_quotes, loaded_snapshot, daily_run_end_to_end
SELECT 'bronze_markets' AS table_name, count(*) AS row_count FROM raw_markets
UNION ALL SELECT 'bronze_tickers', count(*) FROM bronze_tickers_ingest
UNION ALL SELECT 'bronze_global', count(*) FROM bronze_global_ingest
UNION ALL SELECT 'prices', count(*) FROM raw_markets WHERE current_price > 0
UNION ALL SELECT 'tickers', count(*) FROM loaded_quotes
UNION ALL SELECT 'unified', count(*) FROM loaded_snapshot
UNION ALL SELECT 'top_coins', count(*) FROM daily_run_end_to_end
UNION ALL SELECT 'market_sentiment', 2
UNION ALL SELECT 'volatility_ranking', count(*) FROM loaded_snapshot
          WHERE high_price IS NOT NULL AND low_price IS NOT NULL
