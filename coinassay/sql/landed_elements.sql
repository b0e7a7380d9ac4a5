-- The elements of the two list feeds' arrays, with their places.
-- uses: landed_payloads
SELECT feed, payload_id, run_at, ingestion_date,
       generate_subscripts(elements, 1) AS position, unnest(elements) AS element
FROM (
    SELECT *, json_extract(document, '$[*]') AS elements
    FROM landed_payloads
    WHERE feed <> 'global' AND json_type(document) = 'ARRAY'
)
