-- uses: delivered_lines
WITH picked AS (
    SELECT *, [
        nullif(fields[list_position(header, name)], '')
        FOR name IN ['team_id', 'first_season', 'last_season', 'team_name']
    ] AS texts
    FROM delivered_lines
    WHERE file_kind = 'teams' AND line_no > 1
),
checked AS (
    SELECT *,
        CASE
            WHEN NOT fits_header THEN 'shape'
            WHEN list_bool_or([NOT regexp_full_match(v, '-?[0-9]{1,18}') FOR v IN texts[1:3]]) THEN 'type'
            WHEN texts[1] IS NULL THEN 'key'
        END AS problem
    FROM picked
)
SELECT file_id, line_no, league_id, v[1]::BIGINT AS team_id, v[4] AS team_name,
    v[2]::BIGINT AS first_season, v[3]::BIGINT AS last_season, problem
FROM (SELECT *, CASE WHEN problem IS NULL THEN texts END AS v FROM checked)
