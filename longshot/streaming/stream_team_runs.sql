-- uses: game_sides, result_game_ids
SELECT league_id, season, team_id, count(DISTINCT opponent_id) FILTER (won) AS n_wins, bool_and(won) AS is_alive,
    arg_min(opponent_id, game_id) FILTER (NOT won) AS eliminated_by, max(day_num) AS last_day
FROM game_sides JOIN result_game_ids USING (game_id, league_id, season)
GROUP BY ALL
