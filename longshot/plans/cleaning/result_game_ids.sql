-- uses: results_in_seasons
SELECT row_number() OVER (ORDER BY league_id, season, day_num NULLS LAST, row_id) AS game_id,
    row_id, league_id, season, day_num
FROM results_in_seasons
