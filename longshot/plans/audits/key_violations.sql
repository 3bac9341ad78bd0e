-- uses: clean_table_keys, clean_games, clean_seeds
SELECT table_name, 'duplicate_key' AS violation, key_value, count(*) AS n_rows
FROM clean_table_keys WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'tournament_seeds', 'null_key', team_id::VARCHAR, count(*)
FROM clean_seeds WHERE team_season IS NULL GROUP BY ALL
UNION ALL
SELECT 'tournament_seeds', 'unknown_team', team_id::VARCHAR, count(*)
FROM clean_seeds ANTI JOIN team_list USING (team_id) GROUP BY ALL
UNION ALL
SELECT 'tournament_games', 'unknown_team', team_id::VARCHAR, count(DISTINCT game_id)
FROM (SELECT game_id, unnest([w_team_id, l_team_id]) AS team_id FROM clean_games) ANTI JOIN team_list USING (team_id)
GROUP BY ALL
