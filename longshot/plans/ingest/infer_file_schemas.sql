-- uses: delivered_lines
WITH cells AS (
    SELECT file_id, line_no, generate_subscripts(fields, 1) AS column_no,
        unnest(fields) AS cell, unnest(header) AS column_name
    FROM delivered_lines
    WHERE fits_header AND header IS NOT NULL
),
filled AS (SELECT *, CASE WHEN line_no > 1 THEN nullif(cell, '') END AS v FROM cells)
SELECT file_id, column_no, column_name,
    count(v) AS n_values,
    count(*) - 1 - count(v) AS n_empty,
    CASE
        WHEN count(v) = 0 THEN NULL
        WHEN bool_and(regexp_full_match(v, '-?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, '-?[0-9]{1,18}(\.[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM filled
GROUP BY file_id, column_no, column_name
