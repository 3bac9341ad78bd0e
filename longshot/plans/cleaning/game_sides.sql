-- Every clean game twice, once from each team's side.
-- uses: clean_games
SELECT game_id, league_id, season, round_name, upset, true AS won, w_team_id AS team_id, w_team_name AS team_name,
    w_team_season AS team_season, w_seed AS seed_num, l_team_id AS opponent_id, l_seed AS opponent_seed
FROM clean_games
UNION ALL
SELECT game_id, league_id, season, round_name, upset, false, l_team_id, l_team_name,
    l_team_season, l_seed, w_team_id, w_seed
FROM clean_games
