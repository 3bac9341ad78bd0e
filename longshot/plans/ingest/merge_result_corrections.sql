-- uses: load_result_files
WITH versions AS (
    SELECT *, false AS is_line FROM game_results
    UNION ALL BY NAME
    SELECT lines.*, landed_at, true AS is_line
    FROM load_result_files AS lines JOIN csv_drops USING (file_id)
    WHERE problem IS NULL
)
SELECT league_id, season, day_num, w_team_id, w_score, l_team_id, l_score,
    count(*) OVER game AS n_versions,
    CASE WHEN bool_and(is_line) OVER game THEN 'added'
        WHEN bool_or(is_line) OVER game THEN 'replaced' ELSE 'stored' END AS origin
FROM versions
WINDOW game AS (PARTITION BY league_id, season, least(w_team_id, l_team_id), greatest(w_team_id, l_team_id))
QUALIFY row_number() OVER (
    game ORDER BY is_line DESC, landed_at DESC, file_id DESC, line_no DESC, received_at DESC, row_id DESC
) = 1
