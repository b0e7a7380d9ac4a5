-- uses: landed_payloads, landed_elements
WITH tries AS (
    SELECT feed, run_at, ingestion_date, page, collected,
           CASE WHEN json_type(document) = 'ARRAY' THEN coalesce(objects, 0) END AS records
    FROM landed_payloads
    LEFT JOIN (
        SELECT feed, payload_id, count(*) AS objects,
               bool_or(feed = 'markets' OR ends_with(element ->> 'symbol', 'USDT')) AS collected
        FROM landed_elements WHERE json_type(element) = 'OBJECT' GROUP BY ALL
    ) USING (feed, payload_id)
    WHERE feed <> 'global'
), runs AS (
    SELECT feed, run_at, ingestion_date, count(*) AS pages, count(*) - count(records) AS failed_pages,
           CAST(sum(tries) - count(*) AS BIGINT) AS retries, CAST(coalesce(sum(records), 0) AS BIGINT) AS records,
           max(page) AS last_page, bool_or(collected) AS collected
    FROM (
        SELECT feed, run_at, ingestion_date, page, count(*) AS tries, max(records) AS records,
               bool_or(collected) AS collected
        FROM tries GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT feed, run_at, pages, failed_pages, greatest(max(last_page) OVER same_date - pages, 0) AS missing_pages,
       retries, records,
       run_at IS NOT DISTINCT FROM max(run_at) FILTER (collected) OVER same_date AS is_last_with_records,
       100 * records / nullif(max(records) OVER same_date, 0) AS share_of_fullest_pct
FROM runs
WINDOW same_date AS (PARTITION BY feed, ingestion_date)
