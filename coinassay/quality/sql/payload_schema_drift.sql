-- uses: landed_elements
WITH RECURSIVE fields AS (
    SELECT feed, ingestion_date, payload_id, position, CAST(NULL AS VARCHAR) AS field_path, element AS value
    FROM landed_elements
    WHERE json_type(element) = 'OBJECT'
    UNION ALL
    SELECT feed, ingestion_date, payload_id, position, concat_ws('.', field_path, member.key), member.value
    FROM (SELECT * FROM fields WHERE json_type(value) = 'OBJECT') parent, json_each(parent.value) member
), counted AS (
    SELECT feed, ingestion_date AS date, field_path,
           CASE coalesce(json_type(value), 'NULL')
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
           count(DISTINCT (payload_id, position)) AS records
    FROM fields
    WHERE json_type(value) IS DISTINCT FROM 'OBJECT'
    GROUP BY 1, 2, 3, 4
)
SELECT *, date = min(date) OVER (PARTITION BY feed, field_path, json_type) AS is_new FROM counted
