-- uses: contests
SELECT game_id, league_id, season, round_name, w_seed, l_seed, upset FROM contests
