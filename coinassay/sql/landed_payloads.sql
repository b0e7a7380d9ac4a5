-- The payloads of all feeds, with the body as a document where it is a success and well-formed.
SELECT feed, payload_id, page, http_status, body,
       make_timestamp(epoch_us(run_at)) AS run_at,
       CAST(make_timestamp(epoch_us(run_at)) AS DATE) AS ingestion_date,
       CASE WHEN http_status BETWEEN 200 AND 299 AND json_valid(body) THEN TRY_CAST(body AS JSON) END AS document
FROM (
    SELECT 'markets' AS feed, payload_id, page, run_at, http_status, body FROM market_payloads
    UNION ALL SELECT 'tickers', payload_id, page, run_at, http_status, body FROM ticker_payloads
    UNION ALL SELECT 'global', payload_id, NULL, run_at, http_status, body FROM global_payloads
)
