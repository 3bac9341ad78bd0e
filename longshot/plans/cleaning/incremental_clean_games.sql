-- uses: clean_games, result_game_ids
SELECT row_id, g.* EXCLUDE (game_id),
    max(CASE WHEN received_at < '2016-03-20' THEN 1 WHEN received_at < '2024-03-20' THEN 2 ELSE 3 END::BIGINT)
        OVER (PARTITION BY g.league_id, g.season) AS last_load
FROM clean_games AS g JOIN result_game_ids USING (game_id) JOIN game_results USING (row_id)
