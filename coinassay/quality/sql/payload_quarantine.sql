-- uses: landed_payloads, landed_elements
SELECT * FROM (
    SELECT feed, payload_id, run_at, http_status,
           CASE WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
                WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty_body'
                WHEN NOT json_valid(body) THEN 'malformed_json'
                WHEN json_type(document) IS DISTINCT FROM if(feed = 'global', 'OBJECT', 'ARRAY') THEN 'wrong_shape'
                WHEN EXISTS (
                    SELECT 1 FROM landed_elements e
                    WHERE e.feed = p.feed AND e.payload_id = p.payload_id
                      AND json_type(element) IS DISTINCT FROM 'OBJECT'
                ) THEN 'bad_elements'
           END AS reason,
           length(body) AS body_chars
    FROM landed_payloads p
)
WHERE reason IS NOT NULL
