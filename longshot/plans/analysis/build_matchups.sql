-- uses: clean_games, matchup_ranks, matchup_differences, matchup_win_shares
SELECT *
FROM clean_games
JOIN matchup_ranks USING (game_id, w_team_season, l_team_season)
JOIN matchup_differences USING (game_id)
JOIN matchup_win_shares USING (game_id)
