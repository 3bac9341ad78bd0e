-- uses: clean_games
UNPIVOT (SELECT count(DISTINCT COLUMNS('^[wl]_team_')) FROM clean_games)
ON COLUMNS(*) INTO NAME column_name VALUE n_distinct
