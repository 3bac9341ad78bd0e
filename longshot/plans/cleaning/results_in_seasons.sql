SELECT * FROM game_results WHERE season >= 2002
