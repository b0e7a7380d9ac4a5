-- uses: bronze_markets_ingest, bronze_tickers_ingest, bronze_global_ingest
SELECT feed, ingestion_date, ingestion_timestamp, count(*) AS row_count
FROM (
    SELECT 'markets' AS feed, ingestion_date, ingestion_timestamp FROM bronze_markets_ingest
    UNION ALL SELECT 'tickers', ingestion_date, ingestion_timestamp FROM bronze_tickers_ingest
    UNION ALL SELECT 'global', ingestion_date, ingestion_timestamp FROM bronze_global_ingest
)
GROUP BY ALL
