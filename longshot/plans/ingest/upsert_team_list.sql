-- uses: load_team_files
WITH updates AS (
    SELECT team_id, league_id, team_name, first_season, last_season
    FROM load_team_files JOIN csv_drops USING (file_id, league_id)
    WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
),
changes AS (SELECT * FROM updates EXCEPT SELECT * FROM team_list)
SELECT *, 'inserted' AS change_kind FROM changes ANTI JOIN team_list USING (team_id)
UNION ALL
SELECT *, 'updated' FROM changes SEMI JOIN team_list USING (team_id)
UNION ALL
SELECT *, 'unchanged' FROM team_list ANTI JOIN changes USING (team_id)
