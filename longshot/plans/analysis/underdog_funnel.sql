-- uses: clean_games, build_matchups, reframe_matchups, underdog_games, model_games
SELECT stage_no::BIGINT AS stage_no, stage, n_games, n_upsets, n_games - n_upsets AS n_non_upsets,
    n_upsets / nullif(n_games, 0) AS upset_rate
FROM (
    SELECT 1, 'clean_games', count(*), count(*) FILTER (upset = 1) FROM clean_games
    UNION ALL SELECT 2, 'in_range', count(*), count(*) FILTER (upset = 1) FROM clean_games
        WHERE season BETWEEN 2010 AND 2024
    UNION ALL SELECT 3, 'matchups', count(*), count(*) FILTER (upset = 1) FROM build_matchups
    UNION ALL SELECT 4, 'reframed', count(*), count(*) FILTER (upset = 1) FROM reframe_matchups
    UNION ALL SELECT 5, 'underdog_games', count(*), count(*) FILTER (upset = 1) FROM underdog_games
    UNION ALL SELECT 6, 'model_games', count(*), count(*) FILTER (upset = 1) FROM model_games
) AS stages (stage_no, stage, n_games, n_upsets)
