-- Every non-empty line of every delivered file with its fields, null if a quote stays open, and its file's header.
WITH lines AS (
    SELECT * EXCLUDE (texts), unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (
        SELECT * EXCLUDE (file_text),
            regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS texts
        FROM csv_drops
    )
),
pieces AS (
    SELECT *, regexp_extract_all(line || ',', '("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|),', 1) AS raw
    FROM lines
    WHERE line != ''
),
split AS (
    SELECT * EXCLUDE (raw),
        CASE WHEN array_to_string(raw, ',') = line THEN [
            if(
                starts_with(piece, '"'),
                replace(regexp_extract(piece, '^"((?:[^"]|"")*)"(.*)', 1), '""', '"')
                    || regexp_extract(piece, '^"((?:[^"]|"")*)"(.*)', 2),
                piece
            )
            FOR piece IN raw
        ] END AS fields
    FROM pieces
)
SELECT *,
    any_value(fields) FILTER (line_no = 1) OVER (PARTITION BY file_id) AS header,
    coalesce(len(fields) = if(bool_or(line_no = 1) OVER (PARTITION BY file_id), len(header), 1), false) AS fits_header
FROM split
