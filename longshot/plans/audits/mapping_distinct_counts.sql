-- uses: game_sides, clean_seeds
WITH uses AS (
    SELECT if(won, 'w_team_name', 'l_team_name') AS column_name, team_id, team_name, team_season FROM game_sides
    UNION ALL
    SELECT 'team_name', team_id, team_name, team_season FROM clean_seeds
)
SELECT column_name, count(team_id) AS n_rows, count(DISTINCT team_list.team_name) AS n_before,
    count(DISTINCT uses.team_name) AS n_after, count(DISTINCT team_season) AS n_keys
FROM (SELECT unnest(['w_team_name', 'l_team_name', 'team_name']) AS column_name)
LEFT JOIN uses USING (column_name)
LEFT JOIN team_list USING (team_id)
GROUP BY column_name
