-- uses: delivered_lines
WITH picked AS (
    SELECT *, [
        nullif(fields[list_position(header, name)], '')
        FOR name IN ['season', 'day_num', 'w_team_id', 'w_score', 'l_team_id', 'l_score']
    ] AS texts
    FROM delivered_lines
    WHERE file_kind = 'results' AND line_no > 1
),
checked AS (
    SELECT *,
        CASE
            WHEN NOT fits_header THEN 'shape'
            WHEN list_bool_or([NOT regexp_full_match(v, '-?[0-9]{1,18}') FOR v IN texts]) THEN 'type'
            WHEN texts[1] IS NULL OR texts[3] IS NULL OR texts[5] IS NULL THEN 'key'
        END AS problem
    FROM picked
)
SELECT file_id, line_no, league_id, v[1] AS season, v[2] AS day_num,
    v[3] AS w_team_id, v[4] AS w_score, v[5] AS l_team_id, v[6] AS l_score, problem
FROM (SELECT *, (CASE WHEN problem IS NULL THEN texts END)::BIGINT[] AS v FROM checked)
