-- uses: result_game_ids, result_rounds, result_upsets, result_keys, respelled_teams
SELECT game_id, r.league_id, r.season, w_team_id, w_score, l_team_id, l_score,
    w_seed, w.team_name AS w_team_name, l_seed, l.team_name AS l_team_name,
    round_name, seed_diff, upset, w_team_season, l_team_season
FROM game_results AS r
JOIN result_game_ids USING (row_id)
JOIN result_rounds USING (row_id)
JOIN result_upsets USING (row_id)
JOIN result_keys USING (row_id)
LEFT JOIN respelled_teams AS w ON w.team_id = w_team_id
LEFT JOIN respelled_teams AS l ON l.team_id = l_team_id
