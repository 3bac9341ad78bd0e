-- uses: answer_objects
WITH fields AS (SELECT DISTINCT endpoint, unnest(json_keys(item)) AS field_name FROM answer_objects),
kinds AS (
    SELECT endpoint, request_year, field_name,
        json_type(item, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind
    FROM answer_objects JOIN fields USING (endpoint)
)
SELECT endpoint, request_year, field_name,
    count(*) AS n_objects,
    count(*) FILTER (kind IS NULL) AS n_absent,
    count(*) FILTER (kind = 'NULL') AS n_null,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
    count(*) FILTER (kind = 'VARCHAR') AS n_string,
    count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS n_other
FROM kinds
GROUP BY ALL
