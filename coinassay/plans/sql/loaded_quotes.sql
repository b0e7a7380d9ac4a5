-- The clean ticker rows after a daily run over all payloads.
-- uses: landed_quotes, bronze_tickers_ingest
SELECT * FROM landed_quotes WHERE ingestion_timestamp IN (SELECT ingestion_timestamp FROM bronze_tickers_ingest)
