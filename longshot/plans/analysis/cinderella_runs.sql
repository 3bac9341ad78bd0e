-- uses: game_sides
SELECT league_id, season, team_id, team_name, seed_num,
    count(DISTINCT opponent_id) FILTER (won) AS n_wins,
    count(DISTINCT opponent_id) FILTER (won AND upset = 1) AS n_upsets,
    min(opponent_seed) FILTER (won) AS best_seed_beaten,
    last(round_name ORDER BY game_id) AS last_round,
    last(won ORDER BY game_id, won) AS won_last
FROM game_sides
GROUP BY ALL
HAVING n_upsets >= 2
