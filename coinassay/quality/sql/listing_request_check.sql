-- uses: landed_payloads, landed_elements
WITH texts AS (
    SELECT payload_id, position, json_keys(element) AS fields, element ->> 'market_cap' AS text_cap,
           element ->> 'price_change_percentage_1h_in_currency' AS text_change_1h,
           element ->> 'price_change_percentage_24h' AS text_change_24h,
           element ->> 'price_change_percentage_7d_in_currency' AS text_change_7d
    FROM landed_elements
    WHERE feed = 'markets' AND json_type(element) = 'OBJECT'
), numbers AS (
    SELECT payload_id, position, fields,
           CASE WHEN regexp_full_match(COLUMNS('text_(.+)'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(COLUMNS('text_(.+)') AS DOUBLE))
                THEN TRY_CAST(COLUMNS('text_(.+)') AS DOUBLE) END AS '\1'
    FROM texts
), compared AS (
    SELECT *, cap > lag(cap IGNORE NULLS) OVER (PARTITION BY payload_id ORDER BY position) AS rises FROM numbers
), pages AS (
    SELECT payload_id, run_at, page, count(position) AS records, count(*) FILTER (rises) AS order_breaks,
           count(position) - count(change_1h) AS missing_1h, count(position) - count(change_24h) AS missing_24h,
           count(position) - count(change_7d) AS missing_7d,
           count(position) > 0 AND NOT list_has_all(flatten(list(fields)), [
               'price_change_percentage_1h_in_currency', 'price_change_percentage_24h',
               'price_change_percentage_7d_in_currency'
           ]) AS span_omitted
    FROM landed_payloads LEFT JOIN compared USING (payload_id)
    WHERE feed = 'markets' AND json_type(document) = 'ARRAY'
    GROUP BY payload_id, run_at, page
)
SELECT *, records <= 100 AND order_breaks = 0 AND NOT span_omitted AS conforms FROM pages
