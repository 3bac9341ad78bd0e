-- uses: game_sides
WITH sides AS (
    SELECT *, min(game_id) FILTER (NOT won) OVER (PARTITION BY league_id, season, team_id) AS first_loss FROM game_sides
)
SELECT league_id, season,
    count(DISTINCT game_id) AS n_games,
    count(DISTINCT list_sort([team_id, opponent_id])) AS n_pairs,
    count(DISTINCT team_id) AS n_teams,
    CASE
        WHEN n_games = 63 THEN 'Plain' WHEN n_games = 64 THEN 'Play-In' WHEN n_games IN (66, 67) THEN 'First Four'
        ELSE 'Unknown'
    END AS bracket_format,
    count(DISTINCT team_id) FILTER (first_loss IS NULL) AS n_unbeaten,
    count(DISTINCT game_id) FILTER (first_loss < game_id) AS n_after_loss,
    bracket_format != 'Unknown' AND n_unbeaten = 1 AND n_after_loss = 0 AS is_sound
FROM sides
GROUP BY league_id, season
