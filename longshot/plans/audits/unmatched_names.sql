-- uses: game_sides, clean_seeds
SELECT table_name, team_name, count(*) AS n_uses
FROM (
    SELECT 'tournament_games' AS table_name, team_name FROM game_sides
    UNION ALL
    SELECT 'tournament_seeds', team_name FROM clean_seeds
) ANTI JOIN raw_four_factors USING (team_name)
WHERE team_name IS NOT NULL
GROUP BY ALL
