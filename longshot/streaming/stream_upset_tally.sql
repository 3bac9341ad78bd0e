-- uses: result_upsets
SELECT league_id, season, count(*) AS n_games, count(*) FILTER (w_seed IS NULL OR l_seed IS NULL) AS n_unseeded,
    sum(upset)::BIGINT AS n_upsets, avg(upset) AS upset_rate, max(seed_diff) FILTER (upset = 1) AS biggest_upset_gap
FROM result_upsets
GROUP BY ALL
